-- history
SELECT doctor_name, count(*) AS n_rows, count(DISTINCT patient_key) AS n_patients,
       count(DISTINCT as_of) AS n_runs
FROM unbooked GROUP BY doctor_name
