-- The first entry of each path whose class exists when its turn comes.
SELECT e.*, b.breed_id
FROM ({entries}) e
JOIN ({first_wins_breeds}) b ON b.synset = e.synset AND b.created_at <= e.entry_no
QUALIFY entry_no = min(entry_no) OVER (PARTITION BY relative_path)
