-- Least squares of price on area_m2 and rooms over complete rows, from the
-- two-feature normal equations.
WITH r AS (SELECT area_m2 AS x1, rooms::DOUBLE AS x2, price AS y FROM listings WHERE listing_id IS NOT NULL AND agency_id IS NOT NULL AND city IS NOT NULL AND property_type IS NOT NULL AND rooms IS NOT NULL AND area_m2 IS NOT NULL AND NOT isnan(area_m2) AND price IS NOT NULL AND NOT isnan(price) AND year_built IS NOT NULL AND energy_class IS NOT NULL AND has_garage IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon) AND listed_on IS NOT NULL AND updated_at IS NOT NULL AND cadastre_no IS NOT NULL AND features IS NOT NULL AND description IS NOT NULL),
s AS (SELECT avg(x1) m1, avg(x2) m2, avg(y) my, var_pop(x1) s11, var_pop(x2) s22,
             covar_pop(x1, x2) s12, covar_pop(x1, y) s1y, covar_pop(x2, y) s2y FROM r),
b AS (SELECT (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
             (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2, m1, m2, my FROM s)
SELECT 'area_m2' AS feature, b1 AS coefficient, my - b1 * m1 - b2 * m2 AS intercept FROM b
UNION ALL
SELECT 'rooms', b2, my - b1 * m1 - b2 * m2 FROM b
