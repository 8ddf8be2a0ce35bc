-- Right-closed five-year age group of every passenger.
WITH p AS (SELECT passenger_id, CASE WHEN isnan(age) THEN NULL ELSE age END AS age FROM passengers)
SELECT passenger_id, age,
       CASE WHEN age > 0 THEN 5 * ceil(age / 5) - 5 END::DOUBLE AS bin_lo,
       CASE WHEN age > 0 THEN 5 * ceil(age / 5) END::DOUBLE AS bin_hi
FROM p
