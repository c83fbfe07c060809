-- standalone
WITH per_row AS (
    SELECT 'bookings' AS "table", source_file, row_no, count(*) AS n FROM bookings GROUP BY ALL
    UNION ALL
    SELECT 'prescriptions', source_file, row_no, count(*) FROM prescriptions GROUP BY ALL
)
SELECT "table", source_file, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct, max(n) AS copies
FROM per_row GROUP BY "table", source_file HAVING max(n) > 1
