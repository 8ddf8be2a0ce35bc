-- Frequency of each non-null conditions value with its rank.
SELECT conditions, count(*)::BIGINT AS count,
       row_number() OVER (ORDER BY count(*) DESC, conditions)::INTEGER AS rank
FROM weather WHERE conditions IS NOT NULL GROUP BY conditions
