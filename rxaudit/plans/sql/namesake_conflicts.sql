-- standalone
SELECT upper(patient_name) AS patient_key,
       count(DISTINCT regexp_replace(snils, '[- ]', '', 'g')) AS n_snils
FROM prescriptions
WHERE patient_name IS NOT NULL AND snils IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT regexp_replace(snils, '[- ]', '', 'g')) >= 2
