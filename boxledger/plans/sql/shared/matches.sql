-- The first existing candidate of every known path.
SELECT relative_path, min(candidate_no) AS candidate_no, arg_min(annotation_path, candidate_no) AS annotation_path
FROM ({candidates}) c
JOIN ({annotation_tree}) t USING (annotation_path)
GROUP BY relative_path
