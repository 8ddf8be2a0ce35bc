-- Hourly demand joined to every reading of its hour, then to holidays.
WITH hourly AS (
    WITH events AS (
        SELECT datetime, user_id, location_id, 1 AS rental_type_direct FROM direct_rentals
        UNION ALL
        SELECT datetime, user_id, location_id, 0 AS rental_type_direct FROM registered_rentals
    )
    SELECT date_trunc('hour', datetime) AS datetime_hour,
           location_id,
           count(*)::BIGINT AS rental_count,
           count_if(rental_type_direct = 1)::BIGINT AS direct_rentals,
           count_if(rental_type_direct = 0)::BIGINT AS registered_rentals,
           (count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS unique_users
    FROM events
    GROUP BY 1, 2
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
)
SELECT d.datetime_hour, d.location_id, d.rental_count, d.direct_rentals, d.registered_rentals, d.unique_users,
       r.temperature_c, r.perceived_temperature_c, r.humidity, r.windspeed_kmh, r.conditions, h.holiday,
       CASE WHEN h.holiday IS NOT NULL THEN 1 ELSE 0 END::INTEGER AS is_holiday
FROM hourly d
LEFT JOIN readings r ON r.datetime_hour = d.datetime_hour
LEFT JOIN holidays h ON h.date = CAST(d.datetime_hour AS DATE)
