-- Listing rows without NULL in any column or NaN in any double column.
SELECT * FROM listings
WHERE listing_id IS NOT NULL AND agency_id IS NOT NULL AND city IS NOT NULL AND property_type IS NOT NULL AND rooms IS NOT NULL AND area_m2 IS NOT NULL AND NOT isnan(area_m2) AND price IS NOT NULL AND NOT isnan(price) AND year_built IS NOT NULL AND energy_class IS NOT NULL AND has_garage IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon) AND listed_on IS NOT NULL AND updated_at IS NOT NULL AND cadastre_no IS NOT NULL AND features IS NOT NULL AND description IS NOT NULL
