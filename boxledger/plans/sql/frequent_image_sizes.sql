SELECT width, height, (sum(count(*)) OVER ())::BIGINT AS sized_images, count(*) AS count_estimate
FROM images
WHERE width IS NOT NULL AND height IS NOT NULL
GROUP BY width, height
QUALIFY 100 * count_estimate >= sized_images
