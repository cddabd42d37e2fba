SELECT synset, breed_id, class_label, breed_name, created_at > 0 AS is_new FROM ({first_wins_breeds})
