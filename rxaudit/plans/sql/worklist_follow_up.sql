-- history
SELECT u.as_of, u.department, u.patient_key, u.issue_date,
       (SELECT min(b.as_of) FROM clean_b b
        WHERE b.role = 'valid' AND b.patient_key = u.patient_key
          AND b.as_of > u.as_of AND b.booking_date >= u.issue_date) AS cleared_on
FROM unbooked u
