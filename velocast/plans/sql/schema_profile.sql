-- Column names, Spark SQL type names and shape of every input table.
SELECT 'registered_rentals' AS dataset, 1::INTEGER AS position, 'id' AS column_name, 'bigint' AS data_type, (SELECT count(*) FROM registered_rentals)::BIGINT AS row_count, 4::INTEGER AS column_count
UNION ALL
SELECT 'registered_rentals' AS dataset, 2::INTEGER AS position, 'datetime' AS column_name, 'timestamp_ntz' AS data_type, (SELECT count(*) FROM registered_rentals)::BIGINT AS row_count, 4::INTEGER AS column_count
UNION ALL
SELECT 'registered_rentals' AS dataset, 3::INTEGER AS position, 'user_id' AS column_name, 'bigint' AS data_type, (SELECT count(*) FROM registered_rentals)::BIGINT AS row_count, 4::INTEGER AS column_count
UNION ALL
SELECT 'registered_rentals' AS dataset, 4::INTEGER AS position, 'location_id' AS column_name, 'bigint' AS data_type, (SELECT count(*) FROM registered_rentals)::BIGINT AS row_count, 4::INTEGER AS column_count
UNION ALL
SELECT 'direct_rentals' AS dataset, 1::INTEGER AS position, 'id' AS column_name, 'bigint' AS data_type, (SELECT count(*) FROM direct_rentals)::BIGINT AS row_count, 4::INTEGER AS column_count
UNION ALL
SELECT 'direct_rentals' AS dataset, 2::INTEGER AS position, 'datetime' AS column_name, 'timestamp_ntz' AS data_type, (SELECT count(*) FROM direct_rentals)::BIGINT AS row_count, 4::INTEGER AS column_count
UNION ALL
SELECT 'direct_rentals' AS dataset, 3::INTEGER AS position, 'user_id' AS column_name, 'bigint' AS data_type, (SELECT count(*) FROM direct_rentals)::BIGINT AS row_count, 4::INTEGER AS column_count
UNION ALL
SELECT 'direct_rentals' AS dataset, 4::INTEGER AS position, 'location_id' AS column_name, 'bigint' AS data_type, (SELECT count(*) FROM direct_rentals)::BIGINT AS row_count, 4::INTEGER AS column_count
UNION ALL
SELECT 'weather' AS dataset, 1::INTEGER AS position, 'id' AS column_name, 'bigint' AS data_type, (SELECT count(*) FROM weather)::BIGINT AS row_count, 7::INTEGER AS column_count
UNION ALL
SELECT 'weather' AS dataset, 2::INTEGER AS position, 'datetime' AS column_name, 'string' AS data_type, (SELECT count(*) FROM weather)::BIGINT AS row_count, 7::INTEGER AS column_count
UNION ALL
SELECT 'weather' AS dataset, 3::INTEGER AS position, 'conditions' AS column_name, 'string' AS data_type, (SELECT count(*) FROM weather)::BIGINT AS row_count, 7::INTEGER AS column_count
UNION ALL
SELECT 'weather' AS dataset, 4::INTEGER AS position, 'temperature_c' AS column_name, 'double' AS data_type, (SELECT count(*) FROM weather)::BIGINT AS row_count, 7::INTEGER AS column_count
UNION ALL
SELECT 'weather' AS dataset, 5::INTEGER AS position, 'perceived_temperature_c' AS column_name, 'double' AS data_type, (SELECT count(*) FROM weather)::BIGINT AS row_count, 7::INTEGER AS column_count
UNION ALL
SELECT 'weather' AS dataset, 6::INTEGER AS position, 'humidity' AS column_name, 'double' AS data_type, (SELECT count(*) FROM weather)::BIGINT AS row_count, 7::INTEGER AS column_count
UNION ALL
SELECT 'weather' AS dataset, 7::INTEGER AS position, 'windspeed_kmh' AS column_name, 'double' AS data_type, (SELECT count(*) FROM weather)::BIGINT AS row_count, 7::INTEGER AS column_count
UNION ALL
SELECT 'holidays' AS dataset, 1::INTEGER AS position, 'id' AS column_name, 'bigint' AS data_type, (SELECT count(*) FROM holidays)::BIGINT AS row_count, 3::INTEGER AS column_count
UNION ALL
SELECT 'holidays' AS dataset, 2::INTEGER AS position, 'date' AS column_name, 'date' AS data_type, (SELECT count(*) FROM holidays)::BIGINT AS row_count, 3::INTEGER AS column_count
UNION ALL
SELECT 'holidays' AS dataset, 3::INTEGER AS position, 'holiday' AS column_name, 'string' AS data_type, (SELECT count(*) FROM holidays)::BIGINT AS row_count, 3::INTEGER AS column_count
UNION ALL
SELECT 'passengers' AS dataset, 1::INTEGER AS position, 'passenger_id' AS column_name, 'bigint' AS data_type, (SELECT count(*) FROM passengers)::BIGINT AS row_count, 9::INTEGER AS column_count
UNION ALL
SELECT 'passengers' AS dataset, 2::INTEGER AS position, 'sex' AS column_name, 'bigint' AS data_type, (SELECT count(*) FROM passengers)::BIGINT AS row_count, 9::INTEGER AS column_count
UNION ALL
SELECT 'passengers' AS dataset, 3::INTEGER AS position, 'age' AS column_name, 'double' AS data_type, (SELECT count(*) FROM passengers)::BIGINT AS row_count, 9::INTEGER AS column_count
UNION ALL
SELECT 'passengers' AS dataset, 4::INTEGER AS position, 'family_size' AS column_name, 'bigint' AS data_type, (SELECT count(*) FROM passengers)::BIGINT AS row_count, 9::INTEGER AS column_count
UNION ALL
SELECT 'passengers' AS dataset, 5::INTEGER AS position, 'fare' AS column_name, 'double' AS data_type, (SELECT count(*) FROM passengers)::BIGINT AS row_count, 9::INTEGER AS column_count
UNION ALL
SELECT 'passengers' AS dataset, 6::INTEGER AS position, 'first_class' AS column_name, 'bigint' AS data_type, (SELECT count(*) FROM passengers)::BIGINT AS row_count, 9::INTEGER AS column_count
UNION ALL
SELECT 'passengers' AS dataset, 7::INTEGER AS position, 'second_class' AS column_name, 'bigint' AS data_type, (SELECT count(*) FROM passengers)::BIGINT AS row_count, 9::INTEGER AS column_count
UNION ALL
SELECT 'passengers' AS dataset, 8::INTEGER AS position, 'third_class' AS column_name, 'bigint' AS data_type, (SELECT count(*) FROM passengers)::BIGINT AS row_count, 9::INTEGER AS column_count
UNION ALL
SELECT 'passengers' AS dataset, 9::INTEGER AS position, 'survived' AS column_name, 'bigint' AS data_type, (SELECT count(*) FROM passengers)::BIGINT AS row_count, 9::INTEGER AS column_count
