-- standalone
WITH units AS (SELECT m.department, unnest(m.units).name AS unit FROM unit_manifest m)
SELECT DISTINCT u.department, u.unit, x.source_file, x.row_no, x.export_date, x.exported_at,
       x.serial_no, x.issue_date, x.doctor_name, x.snils, x.patient_name, x.category_code,
       x.address, x.drug, x.quantity
FROM prescriptions x
JOIN units u
  ON u.unit = regexp_replace(regexp_extract(x.source_file, '[^/]*$'), '(-[0-9]+)?\.xlsx$', '')
