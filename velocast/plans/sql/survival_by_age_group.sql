-- Passengers per five-year age group and survival label, empty groups included.
WITH p AS (SELECT 5 * ceil(age / 5) AS bin_hi, survived FROM passengers WHERE age > 0 AND NOT isnan(age)),
bins AS (SELECT unnest(generate_series(1, (SELECT max(bin_hi) FROM p)::BIGINT // 5)) * 5.0 AS bin_hi),
grid AS (SELECT bin_hi, unnest([0, 1]) AS survived FROM bins)
SELECT (g.bin_hi - 5)::DOUBLE AS bin_lo, g.bin_hi::DOUBLE AS bin_hi, g.survived::BIGINT AS survived,
       (SELECT count(*) FROM p WHERE p.bin_hi = g.bin_hi AND p.survived = g.survived)::BIGINT AS count
FROM grid g
