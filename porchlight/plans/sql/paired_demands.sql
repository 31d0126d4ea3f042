-- One need per district and block pair of each user's first demand.
-- uses: demand_places
SELECT demand_id, user_id, city, if(district = '0', '', district) AS district, if(block = '0', '', block) AS block,
       bedrooms, price, count(*) AS n
FROM demand_places WHERE first_of_user GROUP BY ALL
