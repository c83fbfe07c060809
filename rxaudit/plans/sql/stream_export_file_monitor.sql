-- standalone
SELECT 'bookings' AS "table", source_file, min(export_date) AS export_date,
       min(exported_at) AS exported_at, count(*) AS n_rows, count(DISTINCT row_no) AS n_distinct
FROM bookings GROUP BY source_file
UNION ALL
SELECT 'prescriptions', source_file, min(export_date), min(exported_at), count(*),
       count(DISTINCT row_no)
FROM prescriptions GROUP BY source_file
