-- The ten strongest neighbours of each listing.
-- uses: listing_pairs
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY co_count DESC, other_id))::INT AS rank, other_id,
       co_count
FROM listing_pairs QUALIFY rank <= 10
