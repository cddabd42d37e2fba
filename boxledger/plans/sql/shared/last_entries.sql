-- The last entry of each path, with the number of its first.
SELECT *, min(entry_no) OVER (PARTITION BY relative_path) AS first_entry_no
FROM ({entries})
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY relative_path)
