-- The paths that are stored or listed.
SELECT relative_path FROM images UNION SELECT relative_path FROM ({entries})
