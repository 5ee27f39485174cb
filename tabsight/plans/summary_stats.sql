-- count, mean, sample stddev, min and max of the numeric listing columns.
SELECT 'listing_id' AS column, count(listing_id) AS count, avg(listing_id::DOUBLE) AS mean, stddev_samp(listing_id::DOUBLE) AS stddev, min(listing_id)::DOUBLE AS min, max(listing_id)::DOUBLE AS max FROM listings
UNION ALL
SELECT 'agency_id' AS column, count(agency_id) AS count, avg(agency_id::DOUBLE) AS mean, stddev_samp(agency_id::DOUBLE) AS stddev, min(agency_id)::DOUBLE AS min, max(agency_id)::DOUBLE AS max FROM listings
UNION ALL
SELECT 'rooms' AS column, count(rooms) AS count, avg(rooms::DOUBLE) AS mean, stddev_samp(rooms::DOUBLE) AS stddev, min(rooms)::DOUBLE AS min, max(rooms)::DOUBLE AS max FROM listings
UNION ALL
SELECT 'area_m2' AS column, count(area_m2) AS count, avg(area_m2::DOUBLE) AS mean, stddev_samp(area_m2::DOUBLE) AS stddev, min(area_m2)::DOUBLE AS min, max(area_m2)::DOUBLE AS max FROM listings
UNION ALL
SELECT 'price' AS column, count(price) AS count, avg(price::DOUBLE) AS mean, stddev_samp(price::DOUBLE) AS stddev, min(price)::DOUBLE AS min, max(price)::DOUBLE AS max FROM listings
UNION ALL
SELECT 'year_built' AS column, count(year_built) AS count, avg(year_built::DOUBLE) AS mean, stddev_samp(year_built::DOUBLE) AS stddev, min(year_built)::DOUBLE AS min, max(year_built)::DOUBLE AS max FROM listings
UNION ALL
SELECT 'lat' AS column, count(lat) AS count, avg(lat::DOUBLE) AS mean, stddev_samp(lat::DOUBLE) AS stddev, min(lat)::DOUBLE AS min, max(lat)::DOUBLE AS max FROM listings
UNION ALL
SELECT 'lon' AS column, count(lon) AS count, avg(lon::DOUBLE) AS mean, stddev_samp(lon::DOUBLE) AS stddev, min(lon)::DOUBLE AS min, max(lon)::DOUBLE AS max FROM listings
UNION ALL
SELECT 'cadastre_no' AS column, count(cadastre_no) AS count, avg(cadastre_no::DOUBLE) AS mean, stddev_samp(cadastre_no::DOUBLE) AS stddev, min(cadastre_no)::DOUBLE AS min, max(cadastre_no)::DOUBLE AS max FROM listings
