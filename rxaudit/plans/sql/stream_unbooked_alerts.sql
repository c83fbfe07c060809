-- history
SELECT as_of, department, unit, issue_date, snils, patient_key FROM unbooked
