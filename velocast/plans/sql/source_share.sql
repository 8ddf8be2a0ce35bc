-- Events per source with the total and percentage.
WITH events AS (
    SELECT id, datetime, user_id, location_id, 1 AS rental_type_direct FROM direct_rentals
    UNION ALL
    SELECT id, datetime, user_id, location_id, 0 AS rental_type_direct FROM registered_rentals
)
SELECT CASE WHEN rental_type_direct = 1 THEN 'Direct' ELSE 'Registered' END AS source,
       count(*)::BIGINT AS rental_count,
       (SELECT count(*) FROM events)::BIGINT AS total_count,
       100.0 * count(*) / (SELECT count(*) FROM events) AS share_pct
FROM events GROUP BY 1
