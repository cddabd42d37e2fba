SELECT e.shard_id, e.split, e.pos, breed_id, image_id
FROM ({entries}) e
JOIN ({listed_breeds}) b USING (synset)
JOIN ({listed_images}) i USING (relative_path)
