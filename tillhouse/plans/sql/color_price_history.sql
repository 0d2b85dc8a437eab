WITH marked AS (
    SELECT *, lag(snapshot_at) OVER w IS NULL
              OR currency IS DISTINCT FROM lag(currency) OVER w
              OR color_full_price IS DISTINCT FROM lag(color_full_price) OVER w
              OR color_current_price IS DISTINCT FROM lag(color_current_price) OVER w AS starts
    FROM color_states WINDOW w AS (PARTITION BY color ORDER BY snapshot_at)
),
numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY color ORDER BY snapshot_at)::INTEGER AS version_no
    FROM marked
)
SELECT color, version_no, currency, color_full_price, color_current_price, min(snapshot_at) AS valid_from,
       lead(min(snapshot_at)) OVER (PARTITION BY color ORDER BY version_no) AS valid_to, count(*) AS snapshots
FROM numbered GROUP BY color, version_no, currency, color_full_price, color_current_price
