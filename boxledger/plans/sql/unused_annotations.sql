WITH tree AS ({annotation_tree}), possible AS ({candidates}), used AS ({matches})
SELECT file_path, f.class_folder,
    CASE
        WHEN annotation_path IS NULL THEN 'other_root'
        WHEN annotation_path IN (SELECT annotation_path FROM possible) THEN 'shadowed'
        ELSE 'orphan'
    END AS reason
FROM annotation_files f
LEFT JOIN tree USING (file_path)
ANTI JOIN used USING (annotation_path)
