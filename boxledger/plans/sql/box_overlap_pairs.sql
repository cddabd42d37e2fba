SELECT * FROM ({overlap_pairs})
