SELECT relative_path, synset, file_name, breed_id
FROM ({last_entries}) e LEFT JOIN breeds USING (synset) ANTI JOIN images USING (relative_path)
