-- The stored boxes that have a positive width and height.
SELECT * FROM ({boxes}) WHERE xmax > xmin AND ymax > ymin
