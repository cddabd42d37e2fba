SELECT image_id, candidate_no, annotation_path FROM images JOIN ({matches}) m USING (relative_path)
