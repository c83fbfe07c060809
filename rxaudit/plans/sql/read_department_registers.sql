-- standalone
SELECT regexp_replace(regexp_extract(source_file, '[^/]*$'), '(-[0-9]+)*\.xlsx$', '') AS department,
       source_file, row_no, cells[1] AS unit, cells[3] AS issue_date, cells[5] AS snils,
       cells[6] AS patient_name
FROM export_cells
WHERE starts_with(source_file, 'raw/register/') AND row_no >= 2
  AND len(list_filter(cells, lambda x: x IS NOT NULL)) > 0
