-- The descriptive-statistics table of the listings: per column its type, the
-- table's shape, NULL share and count, mean, sample stddev, min and max as text.
SELECT 'listing_id' AS column, 'bigint' AS dtype, count(*) AS rows, 17 AS columns, 100.0 * count(*) FILTER (WHERE listing_id IS NULL) / count(*) AS null_pct, count(listing_id) AS count, avg(listing_id::DOUBLE) AS mean, stddev_samp(listing_id::DOUBLE) AS stddev, min(listing_id)::VARCHAR AS min, max(listing_id)::VARCHAR AS max FROM listings
UNION ALL
SELECT 'agency_id' AS column, 'bigint' AS dtype, count(*) AS rows, 17 AS columns, 100.0 * count(*) FILTER (WHERE agency_id IS NULL) / count(*) AS null_pct, count(agency_id) AS count, avg(agency_id::DOUBLE) AS mean, stddev_samp(agency_id::DOUBLE) AS stddev, min(agency_id)::VARCHAR AS min, max(agency_id)::VARCHAR AS max FROM listings
UNION ALL
SELECT 'city' AS column, 'string' AS dtype, count(*) AS rows, 17 AS columns, 100.0 * count(*) FILTER (WHERE city IS NULL) / count(*) AS null_pct, count(city) AS count, avg(TRY_CAST(city AS DOUBLE)) AS mean, stddev_samp(TRY_CAST(city AS DOUBLE)) AS stddev, min(city) AS min, max(city) AS max FROM listings
UNION ALL
SELECT 'property_type' AS column, 'string' AS dtype, count(*) AS rows, 17 AS columns, 100.0 * count(*) FILTER (WHERE property_type IS NULL) / count(*) AS null_pct, count(property_type) AS count, avg(TRY_CAST(property_type AS DOUBLE)) AS mean, stddev_samp(TRY_CAST(property_type AS DOUBLE)) AS stddev, min(property_type) AS min, max(property_type) AS max FROM listings
UNION ALL
SELECT 'rooms' AS column, 'int' AS dtype, count(*) AS rows, 17 AS columns, 100.0 * count(*) FILTER (WHERE rooms IS NULL) / count(*) AS null_pct, count(rooms) AS count, avg(rooms::DOUBLE) AS mean, stddev_samp(rooms::DOUBLE) AS stddev, min(rooms)::VARCHAR AS min, max(rooms)::VARCHAR AS max FROM listings
UNION ALL
SELECT 'area_m2' AS column, 'double' AS dtype, count(*) AS rows, 17 AS columns, 100.0 * count(*) FILTER (WHERE area_m2 IS NULL) / count(*) AS null_pct, count(area_m2) AS count, avg(area_m2::DOUBLE) AS mean, stddev_samp(area_m2::DOUBLE) AS stddev, CASE WHEN isnan(min(area_m2)::DOUBLE) THEN 'NaN' ELSE min(area_m2)::VARCHAR END AS min, CASE WHEN isnan(max(area_m2)::DOUBLE) THEN 'NaN' ELSE max(area_m2)::VARCHAR END AS max FROM listings
UNION ALL
SELECT 'price' AS column, 'double' AS dtype, count(*) AS rows, 17 AS columns, 100.0 * count(*) FILTER (WHERE price IS NULL) / count(*) AS null_pct, count(price) AS count, avg(price::DOUBLE) AS mean, stddev_samp(price::DOUBLE) AS stddev, CASE WHEN isnan(min(price)::DOUBLE) THEN 'NaN' ELSE min(price)::VARCHAR END AS min, CASE WHEN isnan(max(price)::DOUBLE) THEN 'NaN' ELSE max(price)::VARCHAR END AS max FROM listings
UNION ALL
SELECT 'year_built' AS column, 'int' AS dtype, count(*) AS rows, 17 AS columns, 100.0 * count(*) FILTER (WHERE year_built IS NULL) / count(*) AS null_pct, count(year_built) AS count, avg(year_built::DOUBLE) AS mean, stddev_samp(year_built::DOUBLE) AS stddev, min(year_built)::VARCHAR AS min, max(year_built)::VARCHAR AS max FROM listings
UNION ALL
SELECT 'energy_class' AS column, 'string' AS dtype, count(*) AS rows, 17 AS columns, 100.0 * count(*) FILTER (WHERE energy_class IS NULL) / count(*) AS null_pct, count(energy_class) AS count, avg(TRY_CAST(energy_class AS DOUBLE)) AS mean, stddev_samp(TRY_CAST(energy_class AS DOUBLE)) AS stddev, min(energy_class) AS min, max(energy_class) AS max FROM listings
UNION ALL
SELECT 'has_garage' AS column, 'boolean' AS dtype, count(*) AS rows, 17 AS columns, 100.0 * count(*) FILTER (WHERE has_garage IS NULL) / count(*) AS null_pct, NULL::BIGINT AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::VARCHAR AS min, NULL::VARCHAR AS max FROM listings
UNION ALL
SELECT 'lat' AS column, 'double' AS dtype, count(*) AS rows, 17 AS columns, 100.0 * count(*) FILTER (WHERE lat IS NULL) / count(*) AS null_pct, count(lat) AS count, avg(lat::DOUBLE) AS mean, stddev_samp(lat::DOUBLE) AS stddev, CASE WHEN isnan(min(lat)::DOUBLE) THEN 'NaN' ELSE min(lat)::VARCHAR END AS min, CASE WHEN isnan(max(lat)::DOUBLE) THEN 'NaN' ELSE max(lat)::VARCHAR END AS max FROM listings
UNION ALL
SELECT 'lon' AS column, 'double' AS dtype, count(*) AS rows, 17 AS columns, 100.0 * count(*) FILTER (WHERE lon IS NULL) / count(*) AS null_pct, count(lon) AS count, avg(lon::DOUBLE) AS mean, stddev_samp(lon::DOUBLE) AS stddev, CASE WHEN isnan(min(lon)::DOUBLE) THEN 'NaN' ELSE min(lon)::VARCHAR END AS min, CASE WHEN isnan(max(lon)::DOUBLE) THEN 'NaN' ELSE max(lon)::VARCHAR END AS max FROM listings
UNION ALL
SELECT 'listed_on' AS column, 'date' AS dtype, count(*) AS rows, 17 AS columns, 100.0 * count(*) FILTER (WHERE listed_on IS NULL) / count(*) AS null_pct, NULL::BIGINT AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::VARCHAR AS min, NULL::VARCHAR AS max FROM listings
UNION ALL
SELECT 'updated_at' AS column, 'timestamp' AS dtype, count(*) AS rows, 17 AS columns, 100.0 * count(*) FILTER (WHERE updated_at IS NULL) / count(*) AS null_pct, NULL::BIGINT AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::VARCHAR AS min, NULL::VARCHAR AS max FROM listings
UNION ALL
SELECT 'cadastre_no' AS column, 'decimal(22,0)' AS dtype, count(*) AS rows, 17 AS columns, 100.0 * count(*) FILTER (WHERE cadastre_no IS NULL) / count(*) AS null_pct, count(cadastre_no) AS count, avg(cadastre_no::DOUBLE) AS mean, stddev_samp(cadastre_no::DOUBLE) AS stddev, min(cadastre_no)::VARCHAR AS min, max(cadastre_no)::VARCHAR AS max FROM listings
UNION ALL
SELECT 'features' AS column, 'array<string>' AS dtype, count(*) AS rows, 17 AS columns, 100.0 * count(*) FILTER (WHERE features IS NULL) / count(*) AS null_pct, NULL::BIGINT AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::VARCHAR AS min, NULL::VARCHAR AS max FROM listings
UNION ALL
SELECT 'description' AS column, 'string' AS dtype, count(*) AS rows, 17 AS columns, 100.0 * count(*) FILTER (WHERE description IS NULL) / count(*) AS null_pct, count(description) AS count, avg(TRY_CAST(description AS DOUBLE)) AS mean, stddev_samp(TRY_CAST(description AS DOUBLE)) AS stddev, min(description) AS min, max(description) AS max FROM listings
