WITH shares AS (
    SELECT breed_id, split, area,
        count(*) FILTER (split = 'train') OVER up_to / nullif(count(*) FILTER (split = 'train') OVER whole, 0) AS train,
        count(*) FILTER (split = 'test') OVER up_to / nullif(count(*) FILTER (split = 'test') OVER whole, 0) AS test
    FROM ({valid_boxes}) b JOIN images USING (image_id) JOIN dataset_split USING (image_id)
    WINDOW whole AS (PARTITION BY breed_id), up_to AS (PARTITION BY breed_id ORDER BY area)
)
SELECT
    breed_id,
    count(*) FILTER (split = 'train') AS train_boxes,
    count(*) FILTER (split = 'test') AS test_boxes,
    max(abs(train - test)) AS max_gap,
    avg(area) FILTER (split = 'test') / avg(area) FILTER (split = 'train') AS mean_ratio
FROM shares
GROUP BY breed_id
HAVING train_boxes > 0 AND test_boxes > 0
