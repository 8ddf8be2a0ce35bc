-- Every streamed rental with its hour's weather (rolled up) and each holiday entry of its date.
WITH hourly_weather AS (
    WITH readings AS (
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
    )
    SELECT datetime_hour,
           avg(temperature_c) AS temperature_c,
           avg(perceived_temperature_c) AS perceived_temperature_c,
           avg(humidity) AS humidity,
           avg(windspeed_kmh) AS windspeed_kmh,
           arg_min_null(conditions, id) AS conditions
    FROM readings
    GROUP BY datetime_hour
),
events AS (
    SELECT id, datetime, user_id, location_id, 1 AS rental_type_direct FROM direct_rentals
    UNION ALL
    SELECT id, datetime, user_id, location_id, 0 AS rental_type_direct FROM registered_rentals
)
SELECT e.id, e.rental_type_direct::INTEGER AS rental_type_direct, e.datetime, date_trunc('hour', e.datetime) AS datetime_hour,
       e.location_id, e.user_id, w.temperature_c, w.perceived_temperature_c, w.humidity, w.windspeed_kmh, w.conditions,
       h.holiday, CASE WHEN h.holiday IS NOT NULL THEN 1 ELSE 0 END::INTEGER AS is_holiday
FROM events e
LEFT JOIN hourly_weather w ON w.datetime_hour = date_trunc('hour', e.datetime)
LEFT JOIN holidays h ON h.date = CAST(e.datetime AS DATE)
