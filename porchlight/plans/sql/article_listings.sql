-- The listing behind each article id that occurs once.
-- uses: all_listings
SELECT a.id AS article_id, a.inventory_id, a.is_marketing, l.inventory_id IS NOT NULL AS listing_exists
FROM (SELECT *, if(resource = 1, 0, 1) AS is_marketing FROM article QUALIFY count(*) OVER (PARTITION BY id) = 1) a
LEFT JOIN all_listings l ON l.inventory_id = a.inventory_id AND l.is_marketing = a.is_marketing
