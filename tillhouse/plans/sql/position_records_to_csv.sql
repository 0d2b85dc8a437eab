WITH records AS (
    SELECT unnest(CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END) AS record FROM position_files
),
dated AS (
    SELECT record, try_cast(record ->> 'date' AS DATE) AS date
    FROM records WHERE regexp_full_match(record ->> 'date', '\d{4}-\d\d-\d\d')
)
SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month, day(date)::INTEGER AS day,
       (record ->> 'user_id')::BIGINT AS user_id, (record ->> 'x_coordinate')::DOUBLE AS x_coordinate,
       (record ->> 'y_coordinate')::DOUBLE AS y_coordinate
FROM dated WHERE date IS NOT NULL
