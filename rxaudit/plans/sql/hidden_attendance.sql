SELECT patient_key, booking_date, kept_status, later_status FROM (
    SELECT patient_key, booking_date,
           first(status ORDER BY source_file, row_no) AS kept_status,
           first(status ORDER BY source_file, row_no) FILTER (
               WHERE status IS NOT NULL AND status NOT IN ('Запись отменена', 'Запись перенесена'))
             AS later_status,
           count(*) FILTER (
               WHERE status IS NOT NULL AND status NOT IN ('Запись отменена', 'Запись перенесена'))
             AS n_later
    FROM b_rows, params p
    WHERE patient_key IS NOT NULL AND booking_date BETWEEN p.period_start AND p.as_of
    GROUP BY patient_key, booking_date
) WHERE n_later > 0
  AND (kept_status IS NULL OR kept_status IN ('Запись отменена', 'Запись перенесена'))
