-- standalone
WITH units AS (
    SELECT m.department, u.name AS unit,
           CAST(row_number() OVER (ORDER BY m.department_pos, u.pos) AS INTEGER) AS unit_pos
    FROM unit_manifest m,
         LATERAL (SELECT unnest(m.units).name AS name, generate_subscripts(m.units, 1) AS pos) u
),
rows AS (
    SELECT c.*, max(row_no) OVER (PARTITION BY source_file) AS last_row,
           regexp_replace(regexp_extract(source_file, '[^/]*$'), '(-[0-9]+)*\.xlsx$', '') AS unit
    FROM export_cells c
    WHERE starts_with(source_file, 'raw/rx/')
      AND len(list_filter(cells, lambda x: x IS NOT NULL)) > 0
)
SELECT u.department, u.unit, u.unit_pos, r.source_file, r.row_no,
       cells[3] AS serial_no, cells[4] AS issue_date, cells[5] AS doctor_name, cells[9] AS snils,
       cells[12] AS patient_name, cells[14] AS category_code, cells[16] AS address,
       cells[19] AS drug, cells[24] AS quantity
FROM rows r JOIN units u ON u.unit = r.unit
WHERE r.row_no >= 13 AND r.row_no <= r.last_row - 18
