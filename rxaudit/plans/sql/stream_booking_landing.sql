-- standalone
SELECT DISTINCT source_file, row_no, export_date, exported_at, branch, cabinet, patient_raw,
       appointment_time, status
FROM bookings
