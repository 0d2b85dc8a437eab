WITH steps AS (
    SELECT lag(snapshot_at) OVER (ORDER BY snapshot_at) AS earlier_at, snapshot_at AS later_at
    FROM (SELECT DISTINCT snapshot_at FROM catalog) QUALIFY earlier_at IS NOT NULL
),
compared AS (
    SELECT later_at AS snapshot_at, uid,
           CASE WHEN a.uid IS NULL THEN 'added' WHEN b.uid IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
           CASE WHEN change_type = 'changed' THEN concat_ws(',',
               if(a.category IS DISTINCT FROM b.category, 'category', NULL),
               if(a.channel IS DISTINCT FROM b.channel, 'channel', NULL),
               if(a.color_current_price IS DISTINCT FROM b.color_current_price, 'color_current_price', NULL),
               if(a.color_in_stock IS DISTINCT FROM b.color_in_stock, 'color_in_stock', NULL),
               if(a.current_price IS DISTINCT FROM b.current_price, 'current_price', NULL),
               if(a.label IS DISTINCT FROM b.label, 'label', NULL),
               if(a.title IS DISTINCT FROM b.title, 'title', NULL)) END AS changed_columns
    FROM (SELECT * FROM uid_states JOIN steps ON snapshot_at = earlier_at) a
    FULL JOIN (SELECT * FROM uid_states JOIN steps ON snapshot_at = later_at) b USING (later_at, uid)
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
