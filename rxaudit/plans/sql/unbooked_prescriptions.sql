SELECT department, unit, issue_date, snils, patient_key
FROM clean_rx r, params p
WHERE r.issue_date = p.as_of
  AND NOT EXISTS (SELECT 1 FROM clean_b b WHERE b.role = 'valid' AND b.patient_key = r.patient_key)
