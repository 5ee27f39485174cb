-- NULL share per column of the listings dataset, 0-100.
SELECT 'listing_id' AS column, 100.0 * count(*) FILTER (WHERE listing_id IS NULL) / nullif(count(*), 0) AS null_pct FROM listings
UNION ALL
SELECT 'agency_id' AS column, 100.0 * count(*) FILTER (WHERE agency_id IS NULL) / nullif(count(*), 0) AS null_pct FROM listings
UNION ALL
SELECT 'city' AS column, 100.0 * count(*) FILTER (WHERE city IS NULL) / nullif(count(*), 0) AS null_pct FROM listings
UNION ALL
SELECT 'property_type' AS column, 100.0 * count(*) FILTER (WHERE property_type IS NULL) / nullif(count(*), 0) AS null_pct FROM listings
UNION ALL
SELECT 'rooms' AS column, 100.0 * count(*) FILTER (WHERE rooms IS NULL) / nullif(count(*), 0) AS null_pct FROM listings
UNION ALL
SELECT 'area_m2' AS column, 100.0 * count(*) FILTER (WHERE area_m2 IS NULL) / nullif(count(*), 0) AS null_pct FROM listings
UNION ALL
SELECT 'price' AS column, 100.0 * count(*) FILTER (WHERE price IS NULL) / nullif(count(*), 0) AS null_pct FROM listings
UNION ALL
SELECT 'year_built' AS column, 100.0 * count(*) FILTER (WHERE year_built IS NULL) / nullif(count(*), 0) AS null_pct FROM listings
UNION ALL
SELECT 'energy_class' AS column, 100.0 * count(*) FILTER (WHERE energy_class IS NULL) / nullif(count(*), 0) AS null_pct FROM listings
UNION ALL
SELECT 'has_garage' AS column, 100.0 * count(*) FILTER (WHERE has_garage IS NULL) / nullif(count(*), 0) AS null_pct FROM listings
UNION ALL
SELECT 'lat' AS column, 100.0 * count(*) FILTER (WHERE lat IS NULL) / nullif(count(*), 0) AS null_pct FROM listings
UNION ALL
SELECT 'lon' AS column, 100.0 * count(*) FILTER (WHERE lon IS NULL) / nullif(count(*), 0) AS null_pct FROM listings
UNION ALL
SELECT 'listed_on' AS column, 100.0 * count(*) FILTER (WHERE listed_on IS NULL) / nullif(count(*), 0) AS null_pct FROM listings
UNION ALL
SELECT 'updated_at' AS column, 100.0 * count(*) FILTER (WHERE updated_at IS NULL) / nullif(count(*), 0) AS null_pct FROM listings
UNION ALL
SELECT 'cadastre_no' AS column, 100.0 * count(*) FILTER (WHERE cadastre_no IS NULL) / nullif(count(*), 0) AS null_pct FROM listings
UNION ALL
SELECT 'features' AS column, 100.0 * count(*) FILTER (WHERE features IS NULL) / nullif(count(*), 0) AS null_pct FROM listings
UNION ALL
SELECT 'description' AS column, 100.0 * count(*) FILTER (WHERE description IS NULL) / nullif(count(*), 0) AS null_pct FROM listings
