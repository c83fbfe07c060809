SELECT department, unit, issue_date, patient_key, snils FROM closed WHERE NOT compliant
