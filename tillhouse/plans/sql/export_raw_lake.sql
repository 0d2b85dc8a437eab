WITH snapshot_lines AS (
    SELECT *, date_trunc('minute', snapshot_at) AS named_at FROM catalog
    QUALIFY row_number() OVER (PARTITION BY uid, named_at ORDER BY source_file, row_num) = 1
),
written AS (
    SELECT 'sales' AS kind, sale_day::TIMESTAMP AS named_at, strftime(sale_day, 'data/sales/%Y/%m/%d/') AS folder,
           count(*) AS row_count, first(uid ORDER BY source_file, row_num) AS first_uid,
           last(uid ORDER BY source_file, row_num) AS last_uid, sum(amount)::DECIMAL(28, 2) AS total_sales,
           hash_key(date_digits) AS date_id
    FROM (SELECT DISTINCT * FROM tickets) WHERE sale_day IS NOT NULL GROUP BY sale_day, date_digits
    UNION ALL
    SELECT 'products', named_at, 'data/products/', count(*), first(uid ORDER BY source_file, row_num),
           last(uid ORDER BY source_file, row_num), NULL, NULL
    FROM snapshot_lines GROUP BY named_at
)
-- A uid that spells a missing value is read back from CSV as null.
SELECT kind, named_at, folder, row_count,
       CASE WHEN COLUMNS('_uid$') NOT IN (
           '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
           '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN COLUMNS('_uid$') END,
       total_sales, date_id
FROM written
