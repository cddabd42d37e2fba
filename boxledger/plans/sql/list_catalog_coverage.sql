SELECT
    regexp_extract(relative_path, '^[^/-]*') AS synset,
    count(*) FILTER (image_id IS NULL) AS listed_only,
    count(*) FILTER (entry_no IS NULL) AS stored_only,
    count(image_id + entry_no) AS in_both
FROM images FULL JOIN ({last_entries}) e USING (relative_path)
GROUP BY 1
