-- standalone
SELECT trim(regexp_replace(replace(upper(patient_name), 'Ё', 'Е'), '\s+', ' ', 'g')) AS norm,
       count(DISTINCT patient_name) AS n_variants, count(*) AS n_rows
FROM prescriptions WHERE patient_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT patient_name) >= 2
