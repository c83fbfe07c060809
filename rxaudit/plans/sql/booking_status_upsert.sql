-- standalone
WITH rows AS (
    SELECT split_part(regexp_extract(source_file, '[^/]*$'), '-', 1) AS cabinet_id, *
    FROM bookings
    WHERE patient_raw IS NOT NULL AND appointment_time IS NOT NULL
      AND NOT coalesce(regexp_matches(branch, 'Максимум|Итог|Среднее|Количество', 'i'), false)
)
SELECT cabinet_id, patient_raw, appointment_time,
       arg_max_null(status, (exported_at, source_file, row_no)) AS status,
       max(source_file ORDER BY exported_at DESC, source_file DESC, row_no DESC) AS source_file,
       arg_max_null(row_no, (exported_at, source_file, row_no)) AS row_no,
       max(exported_at) AS exported_at,
       count(DISTINCT source_file) AS n_exports
FROM rows GROUP BY cabinet_id, patient_raw, appointment_time
