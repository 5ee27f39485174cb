-- Distinct non-NULL values per listing column.
SELECT 'listing_id' AS column, count(DISTINCT listing_id) AS n_distinct FROM listings
UNION ALL
SELECT 'agency_id' AS column, count(DISTINCT agency_id) AS n_distinct FROM listings
UNION ALL
SELECT 'city' AS column, count(DISTINCT city) AS n_distinct FROM listings
UNION ALL
SELECT 'property_type' AS column, count(DISTINCT property_type) AS n_distinct FROM listings
UNION ALL
SELECT 'rooms' AS column, count(DISTINCT rooms) AS n_distinct FROM listings
UNION ALL
SELECT 'area_m2' AS column, count(DISTINCT area_m2) AS n_distinct FROM listings
UNION ALL
SELECT 'price' AS column, count(DISTINCT price) AS n_distinct FROM listings
UNION ALL
SELECT 'year_built' AS column, count(DISTINCT year_built) AS n_distinct FROM listings
UNION ALL
SELECT 'energy_class' AS column, count(DISTINCT energy_class) AS n_distinct FROM listings
UNION ALL
SELECT 'has_garage' AS column, count(DISTINCT has_garage) AS n_distinct FROM listings
UNION ALL
SELECT 'lat' AS column, count(DISTINCT lat) AS n_distinct FROM listings
UNION ALL
SELECT 'lon' AS column, count(DISTINCT lon) AS n_distinct FROM listings
UNION ALL
SELECT 'listed_on' AS column, count(DISTINCT listed_on) AS n_distinct FROM listings
UNION ALL
SELECT 'updated_at' AS column, count(DISTINCT updated_at) AS n_distinct FROM listings
UNION ALL
SELECT 'cadastre_no' AS column, count(DISTINCT cadastre_no) AS n_distinct FROM listings
UNION ALL
SELECT 'features' AS column, count(DISTINCT features) AS n_distinct FROM listings
UNION ALL
SELECT 'description' AS column, count(DISTINCT description) AS n_distinct FROM listings
