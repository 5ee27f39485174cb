-- Stable 80/20 split by the md5 bucket of the listing key.
SELECT listing_id, updated_at,
       CASE WHEN ('0x' || substr(md5('1:' || listing_id::VARCHAR), 1, 8))::UBIGINT % 100 < 80
            THEN 'train' ELSE 'test' END AS side
FROM listings
