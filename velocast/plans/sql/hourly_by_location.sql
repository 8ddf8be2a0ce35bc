-- Rentals per hour and station; a null user counts as one distinct user.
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
