WITH
    versions AS (SELECT DISTINCT relative_path, file_name, width, height FROM staged_images),
    staged AS (
        SELECT DISTINCT ON (relative_path) *, count(*) OVER (PARTITION BY relative_path) AS version_count
        FROM versions
        WHERE relative_path IS NOT NULL
    )
SELECT
    relative_path,
    CASE
        WHEN version_count > 1 THEN 'ambiguous'
        WHEN image_id IS NULL THEN 'staged_only'
        WHEN version_count IS NULL THEN 'stored_only'
        WHEN (s.file_name, s.width, s.height) IS DISTINCT FROM (i.file_name, i.width, i.height) THEN 'changed'
    END AS status,
    coalesce(version_count, 0) AS staged_versions,
    image_id AS stored_image_id
FROM images i FULL JOIN staged s USING (relative_path)
WHERE status IS NOT NULL
