-- Age histogram in 30 equal-width bins from min to max, the last bin closed.
WITH a AS (SELECT age FROM passengers WHERE age IS NOT NULL AND NOT isnan(age)),
r AS (SELECT CASE WHEN min(age) = max(age) THEN min(age) - 0.5 ELSE min(age) END AS lo,
             CASE WHEN min(age) = max(age) THEN max(age) + 0.5 ELSE max(age) END AS hi FROM a),
b AS (SELECT unnest(generate_series(1, 30)) AS bin FROM r),
e AS (SELECT bin, lo + (bin - 1) * ((hi - lo) / 30) AS bin_lo, lo + bin * ((hi - lo) / 30) AS bin_hi, hi FROM b, r)
SELECT bin::INTEGER AS bin, bin_lo, bin_hi,
       (SELECT count(*) FROM a WHERE a.age >= e.bin_lo AND (a.age < e.bin_hi OR (e.bin = 30 AND a.age <= e.hi)))::BIGINT AS count
FROM e
