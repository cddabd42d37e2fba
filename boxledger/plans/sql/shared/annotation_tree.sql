-- The files below the best spelling of the annotation folder.
SELECT
    *,
    split_part(file_path, '/', 1) AS root_folder,
    substr(file_path, length(root_folder) + 2) AS annotation_path,
    list_position(['annotation', 'annotations', 'Annotation', 'Annotations'], root_folder) AS root_rank
FROM annotation_files
WHERE contains(file_path, '/')
QUALIFY root_rank = min(root_rank) OVER ()
