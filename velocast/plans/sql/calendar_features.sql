-- Every rental event with its calendar columns (weekend = Saturday and Sunday).
WITH events AS (
    SELECT id, datetime, user_id, location_id, 1 AS rental_type_direct FROM direct_rentals
    UNION ALL
    SELECT id, datetime, user_id, location_id, 0 AS rental_type_direct FROM registered_rentals
)
SELECT id, rental_type_direct::INTEGER AS rental_type_direct, datetime, year(datetime)::INTEGER AS year,
       month(datetime)::INTEGER AS month, day(datetime)::INTEGER AS day, hour(datetime)::INTEGER AS hour,
       dayname(datetime) AS weekday, week(datetime)::INTEGER AS week, isodow(datetime) IN (6, 7) AS is_weekend
FROM events
