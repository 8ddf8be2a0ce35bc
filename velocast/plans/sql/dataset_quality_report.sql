-- Shape, missing cells and both duplicate counts of every input table.
SELECT 'registered_rentals' AS dataset, sum(n)::BIGINT AS row_count, 4::INTEGER AS column_count,
       sum(n * m)::BIGINT AS missing_cells, coalesce(sum(CASE WHEN n > 1 THEN n END), 0)::BIGINT AS duplicate_members,
       sum(n - 1)::BIGINT AS duplicate_extras
FROM (SELECT count(*) AS n, any_value(CASE WHEN id IS NULL THEN 1 ELSE 0 END + CASE WHEN datetime IS NULL THEN 1 ELSE 0 END + CASE WHEN user_id IS NULL THEN 1 ELSE 0 END + CASE WHEN location_id IS NULL THEN 1 ELSE 0 END) AS m FROM registered_rentals GROUP BY id, datetime, user_id, location_id)
UNION ALL
SELECT 'direct_rentals' AS dataset, sum(n)::BIGINT AS row_count, 4::INTEGER AS column_count,
       sum(n * m)::BIGINT AS missing_cells, coalesce(sum(CASE WHEN n > 1 THEN n END), 0)::BIGINT AS duplicate_members,
       sum(n - 1)::BIGINT AS duplicate_extras
FROM (SELECT count(*) AS n, any_value(CASE WHEN id IS NULL THEN 1 ELSE 0 END + CASE WHEN datetime IS NULL THEN 1 ELSE 0 END + CASE WHEN user_id IS NULL THEN 1 ELSE 0 END + CASE WHEN location_id IS NULL THEN 1 ELSE 0 END) AS m FROM direct_rentals GROUP BY id, datetime, user_id, location_id)
UNION ALL
SELECT 'weather' AS dataset, sum(n)::BIGINT AS row_count, 7::INTEGER AS column_count,
       sum(n * m)::BIGINT AS missing_cells, coalesce(sum(CASE WHEN n > 1 THEN n END), 0)::BIGINT AS duplicate_members,
       sum(n - 1)::BIGINT AS duplicate_extras
FROM (SELECT count(*) AS n, any_value(CASE WHEN id IS NULL THEN 1 ELSE 0 END + CASE WHEN datetime IS NULL THEN 1 ELSE 0 END + CASE WHEN conditions IS NULL THEN 1 ELSE 0 END + CASE WHEN (temperature_c IS NULL OR isnan(temperature_c)) THEN 1 ELSE 0 END + CASE WHEN (perceived_temperature_c IS NULL OR isnan(perceived_temperature_c)) THEN 1 ELSE 0 END + CASE WHEN (humidity IS NULL OR isnan(humidity)) THEN 1 ELSE 0 END + CASE WHEN (windspeed_kmh IS NULL OR isnan(windspeed_kmh)) THEN 1 ELSE 0 END) AS m FROM weather GROUP BY id, datetime, conditions, temperature_c, perceived_temperature_c, humidity, windspeed_kmh)
UNION ALL
SELECT 'holidays' AS dataset, sum(n)::BIGINT AS row_count, 3::INTEGER AS column_count,
       sum(n * m)::BIGINT AS missing_cells, coalesce(sum(CASE WHEN n > 1 THEN n END), 0)::BIGINT AS duplicate_members,
       sum(n - 1)::BIGINT AS duplicate_extras
FROM (SELECT count(*) AS n, any_value(CASE WHEN id IS NULL THEN 1 ELSE 0 END + CASE WHEN date IS NULL THEN 1 ELSE 0 END + CASE WHEN holiday IS NULL THEN 1 ELSE 0 END) AS m FROM holidays GROUP BY id, date, holiday)
UNION ALL
SELECT 'passengers' AS dataset, sum(n)::BIGINT AS row_count, 9::INTEGER AS column_count,
       sum(n * m)::BIGINT AS missing_cells, coalesce(sum(CASE WHEN n > 1 THEN n END), 0)::BIGINT AS duplicate_members,
       sum(n - 1)::BIGINT AS duplicate_extras
FROM (SELECT count(*) AS n, any_value(CASE WHEN passenger_id IS NULL THEN 1 ELSE 0 END + CASE WHEN sex IS NULL THEN 1 ELSE 0 END + CASE WHEN (age IS NULL OR isnan(age)) THEN 1 ELSE 0 END + CASE WHEN family_size IS NULL THEN 1 ELSE 0 END + CASE WHEN (fare IS NULL OR isnan(fare)) THEN 1 ELSE 0 END + CASE WHEN first_class IS NULL THEN 1 ELSE 0 END + CASE WHEN second_class IS NULL THEN 1 ELSE 0 END + CASE WHEN third_class IS NULL THEN 1 ELSE 0 END + CASE WHEN survived IS NULL THEN 1 ELSE 0 END) AS m FROM passengers GROUP BY passenger_id, sex, age, family_size, fare, first_class, second_class, third_class, survived)
