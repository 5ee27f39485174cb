-- Rows and top-level columns of the listings dataset.
SELECT count(*) AS rows, 17 AS columns FROM listings
