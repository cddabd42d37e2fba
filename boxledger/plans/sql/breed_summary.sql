SELECT * FROM ({breed_summary})
