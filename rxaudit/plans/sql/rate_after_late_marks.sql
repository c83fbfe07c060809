-- history
WITH exported AS (
    SELECT DISTINCT source_file, row_no, export_date, exported_at, patient_raw, appointment_time, status,
           regexp_extract(regexp_extract(source_file, '[^/]*$'), '^[^-]*') AS cabinet_id
    FROM bookings
    WHERE NOT coalesce(regexp_matches(branch, 'Максимум|Итог|Среднее|Количество', 'i'), false)
),
delays AS (SELECT unnest([0, 1, 7, 28]) AS days_later),
marks AS (
    SELECT d.days_later, f.as_of, f.patient_key, f.booking_date, f.status AS own,
           max(struct_pack(a := m.exported_at, b := m.source_file, c := m.row_no, mark := m.status))
             FILTER (WHERE m.row_no IS NOT NULL) AS latest
    FROM delays d CROSS JOIN b_first f
    JOIN exported e ON e.source_file = f.source_file AND e.row_no = f.row_no
    LEFT JOIN exported m
      ON m.cabinet_id = e.cabinet_id AND m.patient_raw = e.patient_raw AND m.appointment_time = e.appointment_time
     AND m.export_date > f.as_of AND m.export_date <= f.as_of + d.days_later
    GROUP BY ALL
),
known AS (
    SELECT days_later, as_of, patient_key, booking_date,
           CASE WHEN latest IS NULL THEN own ELSE latest.mark END AS status
    FROM marks
)
SELECT r.as_of, d.days_later, r.unit, count(*) AS total, count(k.status) AS compliant,
       CAST(round_even(100 * count(k.status) / count(*), 0) AS BIGINT) AS pct
FROM closed r CROSS JOIN delays d
LEFT JOIN known k
  ON k.as_of = r.as_of AND k.days_later = d.days_later AND k.patient_key = r.patient_key
 AND k.booking_date = r.issue_date
 AND k.status NOT IN ('Неявка', 'Запись отменена', 'Запись перенесена')
WHERE r.as_of + d.days_later <= (SELECT max(export_date) FROM bookings)
GROUP BY r.as_of, d.days_later, r.unit
