-- Both rental logs tagged by source, with hour buckets.
WITH events AS (
    SELECT id, datetime, user_id, location_id, 1 AS rental_type_direct FROM direct_rentals
    UNION ALL
    SELECT id, datetime, user_id, location_id, 0 AS rental_type_direct FROM registered_rentals
)
SELECT id, datetime, date_trunc('hour', datetime) AS datetime_hour, user_id, location_id, rental_type_direct::INTEGER AS rental_type_direct FROM events
