-- Pearson correlation of every ordered pair of passenger columns over rows with both present.
SELECT 'sex' AS column_a, 'sex' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) > 0 THEN 1.0 END AS correlation
FROM passengers WHERE CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END IS NOT NULL AND CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'age' AS column_a, 'sex' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END, CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) * var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END IS NOT NULL AND CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'sex' AS column_a, 'age' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END, CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) * var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END IS NOT NULL AND CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'family_size' AS column_a, 'sex' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END, CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) * var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END IS NOT NULL AND CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'sex' AS column_a, 'family_size' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END, CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) * var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END IS NOT NULL AND CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'sex' AS column_a, 'fare' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END, CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) * var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END IS NOT NULL AND CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'fare' AS column_a, 'sex' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END, CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) * var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END IS NOT NULL AND CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'first_class' AS column_a, 'sex' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END, CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) * var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END IS NOT NULL AND CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'sex' AS column_a, 'first_class' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END, CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) * var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END IS NOT NULL AND CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'second_class' AS column_a, 'sex' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END, CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) * var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END IS NOT NULL AND CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'sex' AS column_a, 'second_class' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END, CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) * var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END IS NOT NULL AND CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'third_class' AS column_a, 'sex' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END, CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) * var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END IS NOT NULL AND CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'sex' AS column_a, 'third_class' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END, CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) * var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END IS NOT NULL AND CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'sex' AS column_a, 'survived' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END, CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) * var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END IS NOT NULL AND CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'survived' AS column_a, 'sex' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END, CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END) * var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(sex::DOUBLE) THEN NULL ELSE sex::DOUBLE END IS NOT NULL AND CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'age' AS column_a, 'age' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) > 0 THEN 1.0 END AS correlation
FROM passengers WHERE CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END IS NOT NULL AND CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'age' AS column_a, 'family_size' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END, CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) * var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END IS NOT NULL AND CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'family_size' AS column_a, 'age' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END, CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) * var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END IS NOT NULL AND CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'fare' AS column_a, 'age' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END, CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) * var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END IS NOT NULL AND CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'age' AS column_a, 'fare' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END, CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) * var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END IS NOT NULL AND CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'age' AS column_a, 'first_class' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END, CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) * var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END IS NOT NULL AND CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'first_class' AS column_a, 'age' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END, CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) * var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END IS NOT NULL AND CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'second_class' AS column_a, 'age' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END, CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) * var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END IS NOT NULL AND CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'age' AS column_a, 'second_class' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END, CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) * var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END IS NOT NULL AND CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'third_class' AS column_a, 'age' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END, CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) * var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END IS NOT NULL AND CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'age' AS column_a, 'third_class' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END, CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) * var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END IS NOT NULL AND CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'survived' AS column_a, 'age' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END, CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) * var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END IS NOT NULL AND CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'age' AS column_a, 'survived' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END, CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END) * var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(age::DOUBLE) THEN NULL ELSE age::DOUBLE END IS NOT NULL AND CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'family_size' AS column_a, 'family_size' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) > 0 THEN 1.0 END AS correlation
FROM passengers WHERE CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END IS NOT NULL AND CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'fare' AS column_a, 'family_size' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END, CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) * var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END IS NOT NULL AND CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'family_size' AS column_a, 'fare' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END, CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) * var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END IS NOT NULL AND CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'first_class' AS column_a, 'family_size' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END, CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) * var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END IS NOT NULL AND CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'family_size' AS column_a, 'first_class' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END, CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) * var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END IS NOT NULL AND CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'second_class' AS column_a, 'family_size' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END, CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) * var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END IS NOT NULL AND CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'family_size' AS column_a, 'second_class' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END, CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) * var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END IS NOT NULL AND CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'third_class' AS column_a, 'family_size' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END, CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) * var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END IS NOT NULL AND CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'family_size' AS column_a, 'third_class' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END, CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) * var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END IS NOT NULL AND CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'survived' AS column_a, 'family_size' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END, CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) * var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END IS NOT NULL AND CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'family_size' AS column_a, 'survived' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END, CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END) * var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(family_size::DOUBLE) THEN NULL ELSE family_size::DOUBLE END IS NOT NULL AND CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'fare' AS column_a, 'fare' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) > 0 THEN 1.0 END AS correlation
FROM passengers WHERE CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END IS NOT NULL AND CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'fare' AS column_a, 'first_class' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END, CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) * var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END IS NOT NULL AND CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'first_class' AS column_a, 'fare' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END, CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) * var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END IS NOT NULL AND CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'second_class' AS column_a, 'fare' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END, CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) * var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END IS NOT NULL AND CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'fare' AS column_a, 'second_class' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END, CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) * var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END IS NOT NULL AND CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'third_class' AS column_a, 'fare' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END, CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) * var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END IS NOT NULL AND CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'fare' AS column_a, 'third_class' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END, CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) * var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END IS NOT NULL AND CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'survived' AS column_a, 'fare' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END, CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) * var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END IS NOT NULL AND CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'fare' AS column_a, 'survived' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END, CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END) * var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(fare::DOUBLE) THEN NULL ELSE fare::DOUBLE END IS NOT NULL AND CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'first_class' AS column_a, 'first_class' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) > 0 THEN 1.0 END AS correlation
FROM passengers WHERE CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END IS NOT NULL AND CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'second_class' AS column_a, 'first_class' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END, CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) * var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END IS NOT NULL AND CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'first_class' AS column_a, 'second_class' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END, CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) * var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END IS NOT NULL AND CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'third_class' AS column_a, 'first_class' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END, CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) * var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END IS NOT NULL AND CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'first_class' AS column_a, 'third_class' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END, CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) * var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END IS NOT NULL AND CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'survived' AS column_a, 'first_class' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END, CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) * var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END IS NOT NULL AND CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'first_class' AS column_a, 'survived' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END, CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END) * var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(first_class::DOUBLE) THEN NULL ELSE first_class::DOUBLE END IS NOT NULL AND CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'second_class' AS column_a, 'second_class' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) > 0 THEN 1.0 END AS correlation
FROM passengers WHERE CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END IS NOT NULL AND CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'second_class' AS column_a, 'third_class' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END, CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) * var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END IS NOT NULL AND CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'third_class' AS column_a, 'second_class' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END, CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) * var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END IS NOT NULL AND CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'second_class' AS column_a, 'survived' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END, CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) * var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END IS NOT NULL AND CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'survived' AS column_a, 'second_class' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END, CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END) * var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(second_class::DOUBLE) THEN NULL ELSE second_class::DOUBLE END IS NOT NULL AND CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'third_class' AS column_a, 'third_class' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) > 0 THEN 1.0 END AS correlation
FROM passengers WHERE CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END IS NOT NULL AND CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'third_class' AS column_a, 'survived' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END, CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) * var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END IS NOT NULL AND CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'survived' AS column_a, 'third_class' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END, CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) / sqrt(var_pop(CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END) * var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END)))) END AS correlation
FROM passengers WHERE CASE WHEN isnan(third_class::DOUBLE) THEN NULL ELSE third_class::DOUBLE END IS NOT NULL AND CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END IS NOT NULL
UNION ALL
SELECT 'survived' AS column_a, 'survived' AS column_b, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) > 0 AND var_pop(CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END) > 0 THEN 1.0 END AS correlation
FROM passengers WHERE CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END IS NOT NULL AND CASE WHEN isnan(survived::DOUBLE) THEN NULL ELSE survived::DOUBLE END IS NOT NULL
