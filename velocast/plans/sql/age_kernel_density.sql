-- Gaussian kernel density of age at 200 points from min to max (Scott bandwidth), also scaled to bin counts.
WITH a AS (SELECT age FROM passengers WHERE age IS NOT NULL AND NOT isnan(age)),
s AS (SELECT min(age) AS lo, max(age) AS hi, count(*) AS n, stddev_samp(age) AS sd FROM a),
r AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi, n,
             sd * pow(n, -0.2) AS h FROM s),
pts AS (SELECT unnest(generate_series(0, 199)) AS point FROM r),
grid AS (SELECT point, lo + point * ((hi - lo) / 199) AS x, n, h, (hi - lo) / 30 AS w FROM pts, r),
d AS (SELECT g.point, g.x, g.n, g.w,
             sum(exp(-pow((g.x - a.age) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
      FROM grid g, a GROUP BY g.point, g.x, g.n, g.h, g.w)
SELECT point::INTEGER AS point, x, density, density * n * w AS expected_count FROM d
