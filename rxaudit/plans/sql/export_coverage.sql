-- standalone
WITH runs AS (SELECT export_date FROM bookings UNION SELECT export_date FROM prescriptions),
expected AS (
    SELECT 'bookings' AS source, cabinet_id AS name FROM cabinets WHERE in_scope
    UNION ALL
    SELECT 'prescriptions', unnest(units).name FROM unit_manifest
),
observed AS (
    SELECT export_date, 'bookings' AS source,
           split_part(regexp_extract(source_file, '[^/]*$'), '-', 1) AS name, source_file
    FROM bookings
    UNION ALL
    SELECT export_date, 'prescriptions',
           regexp_replace(regexp_extract(source_file, '[^/]*$'), '(-[0-9]+)?\.xlsx$', ''), source_file
    FROM prescriptions
)
SELECT r.export_date, e.source, e.name,
       count(DISTINCT o.source_file) AS n_files, count(o.source_file) AS n_rows
FROM runs r CROSS JOIN expected e
LEFT JOIN observed o ON o.export_date = r.export_date AND o.source = e.source AND o.name = e.name
GROUP BY ALL
