-- Balanced class weight n / (k * class_count) per survival class.
WITH c AS (SELECT survived, count(*) AS class_count FROM passengers GROUP BY survived)
SELECT survived, class_count::BIGINT AS class_count,
       (SELECT sum(class_count) FROM c) / ((SELECT count(*) FROM c) * class_count) AS weight
FROM c
