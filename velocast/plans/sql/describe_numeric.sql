-- Count, mean, sample deviation, min, interpolated quartiles and max per passenger column.
SELECT 'sex' AS column_name, count(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END)::BIGINT AS count, avg(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) AS mean,
       CASE WHEN count(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) >= 2 THEN stddev_samp(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) END AS std, min(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) AS min,
       quantile_cont(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END, 0.25) AS p25, quantile_cont(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END, 0.5) AS p50, quantile_cont(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END, 0.75) AS p75, max(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) AS max
FROM passengers
UNION ALL
SELECT 'age' AS column_name, count(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END)::BIGINT AS count, avg(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) AS mean,
       CASE WHEN count(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) >= 2 THEN stddev_samp(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) END AS std, min(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) AS min,
       quantile_cont(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END, 0.25) AS p25, quantile_cont(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END, 0.5) AS p50, quantile_cont(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END, 0.75) AS p75, max(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) AS max
FROM passengers
UNION ALL
SELECT 'family_size' AS column_name, count(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END)::BIGINT AS count, avg(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) AS mean,
       CASE WHEN count(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) >= 2 THEN stddev_samp(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) END AS std, min(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) AS min,
       quantile_cont(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END, 0.25) AS p25, quantile_cont(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END, 0.5) AS p50, quantile_cont(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END, 0.75) AS p75, max(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) AS max
FROM passengers
UNION ALL
SELECT 'fare' AS column_name, count(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END)::BIGINT AS count, avg(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) AS mean,
       CASE WHEN count(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) >= 2 THEN stddev_samp(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) END AS std, min(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) AS min,
       quantile_cont(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END, 0.25) AS p25, quantile_cont(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END, 0.5) AS p50, quantile_cont(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END, 0.75) AS p75, max(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) AS max
FROM passengers
UNION ALL
SELECT 'first_class' AS column_name, count(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END)::BIGINT AS count, avg(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) AS mean,
       CASE WHEN count(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) >= 2 THEN stddev_samp(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) END AS std, min(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) AS min,
       quantile_cont(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END, 0.25) AS p25, quantile_cont(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END, 0.5) AS p50, quantile_cont(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END, 0.75) AS p75, max(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) AS max
FROM passengers
UNION ALL
SELECT 'second_class' AS column_name, count(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END)::BIGINT AS count, avg(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) AS mean,
       CASE WHEN count(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) >= 2 THEN stddev_samp(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) END AS std, min(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) AS min,
       quantile_cont(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END, 0.25) AS p25, quantile_cont(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END, 0.5) AS p50, quantile_cont(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END, 0.75) AS p75, max(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) AS max
FROM passengers
UNION ALL
SELECT 'third_class' AS column_name, count(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END)::BIGINT AS count, avg(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) AS mean,
       CASE WHEN count(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) >= 2 THEN stddev_samp(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) END AS std, min(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) AS min,
       quantile_cont(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END, 0.25) AS p25, quantile_cont(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END, 0.5) AS p50, quantile_cont(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END, 0.75) AS p75, max(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) AS max
FROM passengers
UNION ALL
SELECT 'survived' AS column_name, count(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END)::BIGINT AS count, avg(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) AS mean,
       CASE WHEN count(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) >= 2 THEN stddev_samp(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) END AS std, min(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) AS min,
       quantile_cont(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END, 0.25) AS p25, quantile_cont(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END, 0.5) AS p50, quantile_cont(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END, 0.75) AS p75, max(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) AS max
FROM passengers
