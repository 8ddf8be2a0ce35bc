-- Every event with each reading of its hour and each holiday of its date.
WITH events AS (
    SELECT id, datetime, user_id, location_id, 1 AS rental_type_direct FROM direct_rentals
    UNION ALL
    SELECT id, datetime, user_id, location_id, 0 AS rental_type_direct FROM registered_rentals
),
readings AS (
    WITH trimmed AS (
        SELECT *, regexp_replace(datetime, '^\s+|\s+$', '', 'g') AS t FROM weather
    ), parsed AS (
        SELECT *, CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                       THEN try_cast(replace(t, 'T', ' ') AS TIMESTAMP) END AS ts
        FROM trimmed
    )
    SELECT id,
           ts AS datetime,
           date_trunc('hour', ts) AS datetime_hour,
           CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
           CASE WHEN isnan(perceived_temperature_c) THEN NULL ELSE perceived_temperature_c END AS perceived_temperature_c,
           CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
           CASE WHEN isnan(windspeed_kmh) THEN NULL ELSE windspeed_kmh END AS windspeed_kmh,
           conditions
    FROM parsed
    WHERE ts IS NOT NULL
),
enriched AS (
    SELECT e.id, e.rental_type_direct, e.datetime, date_trunc('hour', e.datetime) AS datetime_hour, e.location_id, e.user_id,
           r.id AS weather_id, r.temperature_c, r.perceived_temperature_c, r.humidity, r.windspeed_kmh, r.conditions,
           h.holiday, CASE WHEN h.holiday IS NOT NULL THEN 1 ELSE 0 END::INTEGER AS is_holiday, h.id AS holiday_id
    FROM events e
    LEFT JOIN readings r ON r.datetime_hour = date_trunc('hour', e.datetime)
    LEFT JOIN holidays h ON h.date = CAST(e.datetime AS DATE)
)
SELECT id, rental_type_direct::INTEGER AS rental_type_direct, datetime, datetime_hour, location_id, user_id, weather_id,
       temperature_c, perceived_temperature_c, humidity, windspeed_kmh, conditions, holiday, is_holiday
FROM enriched
