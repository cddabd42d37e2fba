-- Every image once per box, or once if it has none.
SELECT i.*, coalesce(s.split, 'none') AS split, b.bbox_id, b.area
FROM images i
LEFT JOIN dataset_split s USING (image_id)
LEFT JOIN ({boxes}) b USING (image_id)
