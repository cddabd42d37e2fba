SELECT * FROM ({split_summary}) ORDER BY split
