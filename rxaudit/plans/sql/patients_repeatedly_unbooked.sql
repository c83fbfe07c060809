-- history
SELECT patient_key, count(DISTINCT issue_date) AS n_days, count(DISTINCT as_of) AS n_runs,
       min(issue_date) AS first_issue, max(issue_date) AS last_issue,
       list_sort(list(DISTINCT department)) AS departments
FROM unbooked GROUP BY patient_key HAVING count(DISTINCT issue_date) >= 3
