SELECT color, product, category, color_current_price, last_sale_day,
       ((SELECT max(sale_day) FROM sales) - last_sale_day)::INTEGER AS idle_days
FROM color_states
LEFT JOIN (SELECT color, max(sale_day) AS last_sale_day FROM sales GROUP BY color) USING (color)
WHERE snapshot_at = (SELECT max(snapshot_at) FROM catalog) AND color_in_stock
  AND coalesce((SELECT max(sale_day) FROM sales) - last_sale_day >= 28, true)
