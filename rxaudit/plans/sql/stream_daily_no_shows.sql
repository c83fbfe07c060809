-- standalone
WITH rows AS (
    SELECT split_part(regexp_extract(source_file, '[^/]*$'), '-', 1) AS cabinet_id, *
    FROM bookings
    WHERE patient_raw IS NOT NULL AND appointment_time IS NOT NULL
      AND NOT coalesce(regexp_matches(branch, 'Максимум|Итог|Среднее|Количество', 'i'), false)
),
current AS (
    SELECT cabinet_id, patient_raw, appointment_time,
           arg_max_null(status, (exported_at, source_file, row_no)) AS status,
           arg_max_null(export_date, (exported_at, source_file, row_no)) AS export_date
    FROM rows GROUP BY cabinet_id, patient_raw, appointment_time
),
days AS (
    SELECT *, CAST(CASE
             WHEN regexp_full_match(appointment_time, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
               THEN try_cast(regexp_replace(appointment_time, '^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})', '\3-\2-\1') AS TIMESTAMP)
             WHEN regexp_full_match(appointment_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
               THEN try_cast(appointment_time AS TIMESTAMP)
           END AS DATE) AS visit_date
    FROM current
)
SELECT cabinet_id, visit_date, count(*) AS n_bookings,
       count(*) FILTER (WHERE status = 'Неявка' AND visit_date < export_date) AS n_no_shows
FROM days WHERE visit_date IS NOT NULL GROUP BY cabinet_id, visit_date
