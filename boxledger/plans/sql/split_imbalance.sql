SELECT breed_name, train_count, test_count, difference
FROM ({breed_figures})
WHERE difference > 25
ORDER BY difference DESC, breed_name, breed_id
