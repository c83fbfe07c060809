SELECT b.branch, b.cabinet, b.patient_key,
       CASE WHEN strftime(b.appointment_ts, '%H:%M') = '00:00'
            THEN strftime(b.appointment_ts, '%Y-%m-%d') || ' вне расписания'
            ELSE strftime(b.appointment_ts, '%Y-%m-%d %H:%M') END AS appointment_label
FROM clean_b b JOIN clean_rx r
  ON r.patient_key = b.patient_key AND r.issue_date = b.booking_date
WHERE b.role = 'no_show'
