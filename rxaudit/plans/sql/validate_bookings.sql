-- standalone
SELECT DISTINCT * FROM (
SELECT source_file, row_no,
       CASE
         WHEN coalesce(regexp_matches(branch, 'Максимум|Итог|Среднее|Количество', 'i'), false) THEN 'caption'
         WHEN patient_raw IS NULL OR len(string_split(patient_raw, ' ')) < 4 THEN 'no_key'
         WHEN NOT coalesce(
                (regexp_full_match(appointment_time, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
                 AND try_cast(regexp_replace(appointment_time, '^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})', '\3-\2-\1') AS TIMESTAMP) IS NOT NULL)
             OR (regexp_full_match(appointment_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
                 AND try_cast(appointment_time AS TIMESTAMP) IS NOT NULL), false) THEN 'bad_time'
         WHEN status IS NOT NULL AND status NOT IN ('Явка', 'Неявка', 'Запись отменена', 'Запись перенесена') THEN 'bad_status'
       END AS reason
FROM bookings
) WHERE reason IS NOT NULL
