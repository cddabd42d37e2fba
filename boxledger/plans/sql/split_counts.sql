SELECT split, count(*) AS image_count FROM dataset_split GROUP BY ALL ORDER BY ALL
