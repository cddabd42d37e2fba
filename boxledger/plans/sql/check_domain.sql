SELECT * FROM staged_splits WHERE split NOT IN ('train', 'test')
