-- standalone
WITH units AS (SELECT m.department, unnest(m.units).name AS unit FROM unit_manifest m)
SELECT u.department, count(*) AS n_rows
FROM prescriptions x
JOIN units u
  ON u.unit = regexp_replace(regexp_extract(x.source_file, '[^/]*$'), '(-[0-9]+)?\.xlsx$', '')
WHERE x.export_date = DATE :as_of
GROUP BY u.department
