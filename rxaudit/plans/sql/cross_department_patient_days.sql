SELECT patient_key, issue_date, count(*) AS n_departments, list_sort(list(department)) AS departments
FROM clean_rx GROUP BY patient_key, issue_date HAVING count(*) >= 2
