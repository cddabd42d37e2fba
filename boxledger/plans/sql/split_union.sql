SELECT entry_no, shard_id, split, pos, relative_path, label FROM ({entries})
