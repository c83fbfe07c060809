SELECT b.branch, b.cabinet, count(*) AS n_rows, count(DISTINCT b.patient_key) AS n_patients
FROM clean_b b JOIN clean_rx r
  ON r.patient_key = b.patient_key AND r.issue_date = b.booking_date
WHERE b.role = 'no_show'
GROUP BY b.branch, b.cabinet
