-- The four possible annotation files of every known path.
SELECT
    relative_path,
    unnest([1, 2, 3, 4]) AS candidate_no,
    unnest([stem, stem || '.xml', relative_path, relative_path || '.xml']) AS annotation_path
FROM (SELECT *, regexp_replace(relative_path, '([^/])\.[^./]+$', '\1') AS stem FROM ({known_paths}))
