-- history
WITH outcomes AS (
    SELECT export_date AS as_of, 'bookings' AS feed, 'out_of_scope' AS outcome, 1 AS n FROM bookings
    WHERE regexp_extract(regexp_extract(source_file, '[^/]*$'), '^[^-]*')
          NOT IN (SELECT cabinet_id FROM cabinets WHERE in_scope)
    UNION ALL
    SELECT export_date, 'bookings', 'caption', 1 FROM bookings
    WHERE regexp_extract(regexp_extract(source_file, '[^/]*$'), '^[^-]*')
          IN (SELECT cabinet_id FROM cabinets WHERE in_scope)
      AND regexp_matches(branch, 'Максимум|Итог|Среднее|Количество', 'i')
    UNION ALL
    SELECT as_of, 'bookings',
           CASE WHEN patient_key IS NULL THEN 'no_key'
                WHEN booking_date IS NULL THEN 'bad_time'
                WHEN booking_date NOT BETWEEN period_start AND as_of THEN 'out_of_period'
                ELSE 'not_first' END, 1
    FROM b_rows
    UNION ALL
    SELECT as_of, 'bookings', 'not_first', -1 FROM b_first
    UNION ALL
    SELECT as_of, 'bookings', 'void', 1 FROM b_first
    UNION ALL
    SELECT as_of, 'bookings', 'void', -1 FROM clean_b
    UNION ALL
    SELECT as_of, 'bookings', role, 1 FROM clean_b
    UNION ALL
    SELECT export_date, 'prescriptions', 'unknown_unit', 1 FROM prescriptions
    WHERE regexp_replace(regexp_extract(source_file, '[^/]*$'), '(-[0-9]+)?\.xlsx$', '')
          NOT IN (SELECT unit FROM units)
    UNION ALL
    SELECT as_of, 'prescriptions',
           CASE WHEN patient_key IS NULL THEN 'no_key'
                WHEN issue_date IS NULL THEN 'bad_date'
                WHEN issue_date NOT BETWEEN period_start AND as_of THEN 'out_of_period'
                ELSE 'not_first' END, 1
    FROM rx_rows
    UNION ALL
    SELECT as_of, 'prescriptions', 'not_first', -1 FROM clean_rx
    UNION ALL
    SELECT as_of, 'prescriptions', 'open', 1 FROM clean_rx WHERE issue_date = as_of
    UNION ALL
    SELECT as_of, 'prescriptions', CASE WHEN compliant THEN 'compliant' ELSE 'noncompliant' END, 1 FROM closed
)
SELECT as_of, feed, outcome, CAST(sum(n) AS BIGINT) AS n_rows
FROM outcomes GROUP BY as_of, feed, outcome HAVING sum(n) > 0
