SELECT color, product, color_current_price, color_in_stock, color_label,
       min(snapshot_at) OVER (PARTITION BY color) AS first_seen, snapshot_at AS last_seen,
       snapshot_at = max(snapshot_at) OVER () AS still_listed
FROM color_states QUALIFY row_number() OVER (PARTITION BY color ORDER BY snapshot_at DESC) = 1
