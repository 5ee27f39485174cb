-- One least-squares price model per normalised city; NULL when the fit is
-- not unique (fewer than 3 rows or collinear features).
WITH r AS (SELECT lower(trim(nfc_normalize(city))) AS city, area_m2 AS x1,
                  rooms::DOUBLE AS x2, price AS y FROM listings WHERE listing_id IS NOT NULL AND agency_id IS NOT NULL AND city IS NOT NULL AND property_type IS NOT NULL AND rooms IS NOT NULL AND area_m2 IS NOT NULL AND NOT isnan(area_m2) AND price IS NOT NULL AND NOT isnan(price) AND year_built IS NOT NULL AND energy_class IS NOT NULL AND has_garage IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon) AND listed_on IS NOT NULL AND updated_at IS NOT NULL AND cadastre_no IS NOT NULL AND features IS NOT NULL AND description IS NOT NULL),
s AS (SELECT city, count(*) AS rows, avg(x1) m1, avg(x2) m2, avg(y) my,
             var_pop(x1) s11, var_pop(x2) s22, covar_pop(x1, x2) s12,
             covar_pop(x1, y) s1y, covar_pop(x2, y) s2y FROM r GROUP BY city),
b AS (SELECT city, rows, m1, m2, my,
             CASE WHEN rows >= 3 AND s11 > 0 AND s22 > 0
                       AND s11 * s22 - s12 * s12 > 1e-10 * s11 * s22
                  THEN (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) END AS b1,
             CASE WHEN rows >= 3 AND s11 > 0 AND s22 > 0
                       AND s11 * s22 - s12 * s12 > 1e-10 * s11 * s22
                  THEN (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) END AS b2
      FROM s)
SELECT city, 'area_m2' AS feature, b1 AS coefficient, my - b1 * m1 - b2 * m2 AS intercept, rows FROM b
UNION ALL
SELECT city, 'rooms', b2, my - b1 * m1 - b2 * m2, rows FROM b
