-- Total count per series and date, zero for empty days.
WITH events AS (
    SELECT id, datetime, user_id, location_id, 1 AS rental_type_direct FROM direct_rentals
    UNION ALL
    SELECT id, datetime, user_id, location_id, 0 AS rental_type_direct FROM registered_rentals
),
counts AS (
    SELECT 'Combined' AS series, date_trunc('hour', datetime) AS datetime, count(*) AS n FROM events GROUP BY 2
    UNION ALL
    SELECT CASE WHEN rental_type_direct = 1 THEN 'Direct' ELSE 'Registered' END, date_trunc('hour', datetime), count(*)
    FROM events GROUP BY 1, 2
),
bounds AS (SELECT series, min(datetime) AS lo, max(datetime) AS hi FROM counts GROUP BY series),
spine AS (SELECT series, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS datetime FROM bounds),
dense AS (
    SELECT s.series, s.datetime, coalesce(c.n, 0)::BIGINT AS rental_count,
           year(s.datetime)::INTEGER AS year, month(s.datetime)::INTEGER AS month, day(s.datetime)::INTEGER AS day,
           hour(s.datetime)::INTEGER AS hour, dayname(s.datetime) AS weekday, week(s.datetime)::INTEGER AS week,
           isodow(s.datetime) IN (6, 7) AS is_weekend
    FROM spine s LEFT JOIN counts c ON c.series = s.series AND c.datetime = s.datetime
)
SELECT series, CAST(datetime AS DATE) AS date, sum(rental_count)::BIGINT AS daily_total FROM dense GROUP BY series, 2
