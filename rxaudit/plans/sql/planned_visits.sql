SELECT cabinet, branch, patient_key, booking_date, appointment_ts
FROM clean_b WHERE role = 'valid' AND status = 'Запланирован'
