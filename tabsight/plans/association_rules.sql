-- One-consequent rules with confidence >= 0.5 from the frequent itemsets.
WITH its AS (
WITH rows AS (
  SELECT 'city-' || city AS a, 'property_type-' || property_type AS b,
         'energy_class-' || energy_class AS c,
         'has_garage-' || CASE WHEN has_garage THEN 'true' ELSE 'false' END AS d
  FROM listings WHERE listing_id IS NOT NULL AND agency_id IS NOT NULL AND city IS NOT NULL AND property_type IS NOT NULL AND rooms IS NOT NULL AND area_m2 IS NOT NULL AND NOT isnan(area_m2) AND price IS NOT NULL AND NOT isnan(price) AND year_built IS NOT NULL AND energy_class IS NOT NULL AND has_garage IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon) AND listed_on IS NOT NULL AND updated_at IS NOT NULL AND cadastre_no IS NOT NULL AND features IS NOT NULL AND description IS NOT NULL),
n AS (SELECT count(*) AS n FROM rows),
sets AS (
  SELECT list_sort(list_filter([
           CASE WHEN grouping(a) = 0 THEN a END, CASE WHEN grouping(b) = 0 THEN b END,
           CASE WHEN grouping(c) = 0 THEN c END, CASE WHEN grouping(d) = 0 THEN d END],
           lambda x: x IS NOT NULL)) AS items,
         count(*) AS freq
  FROM rows GROUP BY CUBE (a, b, c, d))
SELECT items, freq FROM sets, n
WHERE len(items) > 0 AND freq >= ceil(0.1 * n.n)
), n AS (SELECT count(*) AS n FROM listings WHERE listing_id IS NOT NULL AND agency_id IS NOT NULL AND city IS NOT NULL AND property_type IS NOT NULL AND rooms IS NOT NULL AND area_m2 IS NOT NULL AND NOT isnan(area_m2) AND price IS NOT NULL AND NOT isnan(price) AND year_built IS NOT NULL AND energy_class IS NOT NULL AND has_garage IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon) AND listed_on IS NOT NULL AND updated_at IS NOT NULL AND cadastre_no IS NOT NULL AND features IS NOT NULL AND description IS NOT NULL),
exploded AS (
  SELECT items, freq, unnest(items) AS x FROM its WHERE len(items) >= 2)
SELECT list_sort(list_filter(e.items, lambda y: y <> e.x)) AS antecedent, [e.x] AS consequent,
       e.freq / a.freq AS confidence,
       (e.freq / a.freq) / (s.freq / n.n) AS lift,
       e.freq / n.n AS support
FROM exploded e
JOIN its a ON a.items = list_sort(list_filter(e.items, lambda y: y <> e.x))
JOIN its s ON s.items = [e.x]
CROSS JOIN n
WHERE e.freq / a.freq >= 0.5
