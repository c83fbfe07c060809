SELECT patient_key, booking_date, role, branch, cabinet, appointment_ts, status, source_file, row_no FROM clean_b
