SELECT color, stored.product, stored.color_current_price AS stored_price, stored.color_in_stock AS stored_in_stock,
       listed.color_current_price AS listed_price, listed.color_in_stock AS listed_in_stock
FROM colors stored JOIN color_states listed USING (color)
WHERE listed.snapshot_at = (SELECT max(snapshot_at) FROM catalog)
  AND (stored_price IS DISTINCT FROM listed_price OR stored_in_stock IS DISTINCT FROM listed_in_stock)
