WITH kept AS (
    SELECT upper(strftime(snapshot_at, '%d%b%Y_%H%M')) AS snapshot, * EXCLUDE (source_file, row_num, snapshot_at)
    FROM catalog_rows QUALIFY row_number() OVER (PARTITION BY snapshot, uid ORDER BY source_file, row_num) = 1
)
SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN (
           '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
           '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN COLUMNS(*) END
FROM kept
