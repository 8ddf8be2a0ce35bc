-- Missing values (null, or NaN in floating columns) per table and column.
SELECT 'registered_rentals' AS dataset, 'id' AS column_name, 1::INTEGER AS position, count_if(id IS NULL)::BIGINT AS missing_count FROM registered_rentals
UNION ALL
SELECT 'registered_rentals' AS dataset, 'datetime' AS column_name, 2::INTEGER AS position, count_if(datetime IS NULL)::BIGINT AS missing_count FROM registered_rentals
UNION ALL
SELECT 'registered_rentals' AS dataset, 'user_id' AS column_name, 3::INTEGER AS position, count_if(user_id IS NULL)::BIGINT AS missing_count FROM registered_rentals
UNION ALL
SELECT 'registered_rentals' AS dataset, 'location_id' AS column_name, 4::INTEGER AS position, count_if(location_id IS NULL)::BIGINT AS missing_count FROM registered_rentals
UNION ALL
SELECT 'direct_rentals' AS dataset, 'id' AS column_name, 1::INTEGER AS position, count_if(id IS NULL)::BIGINT AS missing_count FROM direct_rentals
UNION ALL
SELECT 'direct_rentals' AS dataset, 'datetime' AS column_name, 2::INTEGER AS position, count_if(datetime IS NULL)::BIGINT AS missing_count FROM direct_rentals
UNION ALL
SELECT 'direct_rentals' AS dataset, 'user_id' AS column_name, 3::INTEGER AS position, count_if(user_id IS NULL)::BIGINT AS missing_count FROM direct_rentals
UNION ALL
SELECT 'direct_rentals' AS dataset, 'location_id' AS column_name, 4::INTEGER AS position, count_if(location_id IS NULL)::BIGINT AS missing_count FROM direct_rentals
UNION ALL
SELECT 'weather' AS dataset, 'id' AS column_name, 1::INTEGER AS position, count_if(id IS NULL)::BIGINT AS missing_count FROM weather
UNION ALL
SELECT 'weather' AS dataset, 'datetime' AS column_name, 2::INTEGER AS position, count_if(datetime IS NULL)::BIGINT AS missing_count FROM weather
UNION ALL
SELECT 'weather' AS dataset, 'conditions' AS column_name, 3::INTEGER AS position, count_if(conditions IS NULL)::BIGINT AS missing_count FROM weather
UNION ALL
SELECT 'weather' AS dataset, 'temperature_c' AS column_name, 4::INTEGER AS position, count_if((temperature_c IS NULL OR isnan(temperature_c)))::BIGINT AS missing_count FROM weather
UNION ALL
SELECT 'weather' AS dataset, 'perceived_temperature_c' AS column_name, 5::INTEGER AS position, count_if((perceived_temperature_c IS NULL OR isnan(perceived_temperature_c)))::BIGINT AS missing_count FROM weather
UNION ALL
SELECT 'weather' AS dataset, 'humidity' AS column_name, 6::INTEGER AS position, count_if((humidity IS NULL OR isnan(humidity)))::BIGINT AS missing_count FROM weather
UNION ALL
SELECT 'weather' AS dataset, 'windspeed_kmh' AS column_name, 7::INTEGER AS position, count_if((windspeed_kmh IS NULL OR isnan(windspeed_kmh)))::BIGINT AS missing_count FROM weather
UNION ALL
SELECT 'holidays' AS dataset, 'id' AS column_name, 1::INTEGER AS position, count_if(id IS NULL)::BIGINT AS missing_count FROM holidays
UNION ALL
SELECT 'holidays' AS dataset, 'date' AS column_name, 2::INTEGER AS position, count_if(date IS NULL)::BIGINT AS missing_count FROM holidays
UNION ALL
SELECT 'holidays' AS dataset, 'holiday' AS column_name, 3::INTEGER AS position, count_if(holiday IS NULL)::BIGINT AS missing_count FROM holidays
UNION ALL
SELECT 'passengers' AS dataset, 'passenger_id' AS column_name, 1::INTEGER AS position, count_if(passenger_id IS NULL)::BIGINT AS missing_count FROM passengers
UNION ALL
SELECT 'passengers' AS dataset, 'sex' AS column_name, 2::INTEGER AS position, count_if(sex IS NULL)::BIGINT AS missing_count FROM passengers
UNION ALL
SELECT 'passengers' AS dataset, 'age' AS column_name, 3::INTEGER AS position, count_if((age IS NULL OR isnan(age)))::BIGINT AS missing_count FROM passengers
UNION ALL
SELECT 'passengers' AS dataset, 'family_size' AS column_name, 4::INTEGER AS position, count_if(family_size IS NULL)::BIGINT AS missing_count FROM passengers
UNION ALL
SELECT 'passengers' AS dataset, 'fare' AS column_name, 5::INTEGER AS position, count_if((fare IS NULL OR isnan(fare)))::BIGINT AS missing_count FROM passengers
UNION ALL
SELECT 'passengers' AS dataset, 'first_class' AS column_name, 6::INTEGER AS position, count_if(first_class IS NULL)::BIGINT AS missing_count FROM passengers
UNION ALL
SELECT 'passengers' AS dataset, 'second_class' AS column_name, 7::INTEGER AS position, count_if(second_class IS NULL)::BIGINT AS missing_count FROM passengers
UNION ALL
SELECT 'passengers' AS dataset, 'third_class' AS column_name, 8::INTEGER AS position, count_if(third_class IS NULL)::BIGINT AS missing_count FROM passengers
UNION ALL
SELECT 'passengers' AS dataset, 'survived' AS column_name, 9::INTEGER AS position, count_if(survived IS NULL)::BIGINT AS missing_count FROM passengers
