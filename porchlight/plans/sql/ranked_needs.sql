-- Each user's needs by count and by price.
-- uses: stored_profile
SELECT user_id, city, district, block, community, bedrooms, price, score AS cnt,
       (row_number() OVER (
           PARTITION BY user_id ORDER BY score DESC, city, district, block, community, bedrooms, price
       ))::INT AS cnt_rank,
       (row_number() OVER (
           PARTITION BY user_id
           ORDER BY CASE WHEN regexp_full_match(price, '[0-9]{1,9}') THEN price::INT ELSE 1 END,
                    city, district, block, community, bedrooms, price
       ))::INT AS price_rank
FROM stored_profile WHERE kind = 'need'
