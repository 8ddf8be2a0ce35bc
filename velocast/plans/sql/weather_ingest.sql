-- Weather readings whose trimmed time text is yyyy-MM-dd HH:mm:ss (or with T) and a real time.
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
