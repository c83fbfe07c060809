-- standalone
WITH rows AS (
    SELECT split_part(regexp_extract(source_file, '[^/]*$'), '-', 1) AS cabinet_id, *
    FROM bookings
    WHERE patient_raw IS NOT NULL AND appointment_time IS NOT NULL
      AND NOT coalesce(regexp_matches(branch, 'Максимум|Итог|Среднее|Количество', 'i'), false)
)
SELECT cabinet_id, patient_raw, appointment_time,
       arg_min_null(status, (exported_at, source_file, row_no)) AS first_status,
       arg_max_null(status, (exported_at, source_file, row_no)) AS last_status,
       count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS n_statuses
FROM rows GROUP BY cabinet_id, patient_raw, appointment_time
HAVING count(DISTINCT source_file) >= 2
   AND count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) >= 2
