-- Weekday by hour matrix of mean hourly counts per series.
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
),
days AS (SELECT DISTINCT series FROM dense),
grid AS (SELECT series, unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS weekday FROM days)
SELECT g.series, g.weekday, CASE g.weekday WHEN 'Monday' THEN 1 WHEN 'Tuesday' THEN 2 WHEN 'Wednesday' THEN 3 WHEN 'Thursday' THEN 4 WHEN 'Friday' THEN 5 WHEN 'Saturday' THEN 6 WHEN 'Sunday' THEN 7 END::INTEGER AS weekday_order,
       (SELECT avg(rental_count) FROM dense d WHERE d.series = g.series AND d.weekday = g.weekday AND d.hour = 0) AS hour_0,
       (SELECT avg(rental_count) FROM dense d WHERE d.series = g.series AND d.weekday = g.weekday AND d.hour = 1) AS hour_1,
       (SELECT avg(rental_count) FROM dense d WHERE d.series = g.series AND d.weekday = g.weekday AND d.hour = 2) AS hour_2,
       (SELECT avg(rental_count) FROM dense d WHERE d.series = g.series AND d.weekday = g.weekday AND d.hour = 3) AS hour_3,
       (SELECT avg(rental_count) FROM dense d WHERE d.series = g.series AND d.weekday = g.weekday AND d.hour = 4) AS hour_4,
       (SELECT avg(rental_count) FROM dense d WHERE d.series = g.series AND d.weekday = g.weekday AND d.hour = 5) AS hour_5,
       (SELECT avg(rental_count) FROM dense d WHERE d.series = g.series AND d.weekday = g.weekday AND d.hour = 6) AS hour_6,
       (SELECT avg(rental_count) FROM dense d WHERE d.series = g.series AND d.weekday = g.weekday AND d.hour = 7) AS hour_7,
       (SELECT avg(rental_count) FROM dense d WHERE d.series = g.series AND d.weekday = g.weekday AND d.hour = 8) AS hour_8,
       (SELECT avg(rental_count) FROM dense d WHERE d.series = g.series AND d.weekday = g.weekday AND d.hour = 9) AS hour_9,
       (SELECT avg(rental_count) FROM dense d WHERE d.series = g.series AND d.weekday = g.weekday AND d.hour = 10) AS hour_10,
       (SELECT avg(rental_count) FROM dense d WHERE d.series = g.series AND d.weekday = g.weekday AND d.hour = 11) AS hour_11,
       (SELECT avg(rental_count) FROM dense d WHERE d.series = g.series AND d.weekday = g.weekday AND d.hour = 12) AS hour_12,
       (SELECT avg(rental_count) FROM dense d WHERE d.series = g.series AND d.weekday = g.weekday AND d.hour = 13) AS hour_13,
       (SELECT avg(rental_count) FROM dense d WHERE d.series = g.series AND d.weekday = g.weekday AND d.hour = 14) AS hour_14,
       (SELECT avg(rental_count) FROM dense d WHERE d.series = g.series AND d.weekday = g.weekday AND d.hour = 15) AS hour_15,
       (SELECT avg(rental_count) FROM dense d WHERE d.series = g.series AND d.weekday = g.weekday AND d.hour = 16) AS hour_16,
       (SELECT avg(rental_count) FROM dense d WHERE d.series = g.series AND d.weekday = g.weekday AND d.hour = 17) AS hour_17,
       (SELECT avg(rental_count) FROM dense d WHERE d.series = g.series AND d.weekday = g.weekday AND d.hour = 18) AS hour_18,
       (SELECT avg(rental_count) FROM dense d WHERE d.series = g.series AND d.weekday = g.weekday AND d.hour = 19) AS hour_19,
       (SELECT avg(rental_count) FROM dense d WHERE d.series = g.series AND d.weekday = g.weekday AND d.hour = 20) AS hour_20,
       (SELECT avg(rental_count) FROM dense d WHERE d.series = g.series AND d.weekday = g.weekday AND d.hour = 21) AS hour_21,
       (SELECT avg(rental_count) FROM dense d WHERE d.series = g.series AND d.weekday = g.weekday AND d.hour = 22) AS hour_22,
       (SELECT avg(rental_count) FROM dense d WHERE d.series = g.series AND d.weekday = g.weekday AND d.hour = 23) AS hour_23
FROM grid g
