-- Shared definitions of the cleaned feeds, in DuckDB SQL, for one run dated
-- :as_of.  Every other statement in this folder is appended to this prefix.
params AS (
    SELECT DATE :as_of AS as_of,
           CAST(date_trunc('week', DATE :as_of - 1) AS DATE) AS period_start
),
units AS (
    SELECT m.department_pos, m.department, u.name AS unit,
           CAST(row_number() OVER (ORDER BY m.department_pos, u.pos) AS INTEGER) AS unit_pos
    FROM unit_manifest m,
         LATERAL (SELECT unnest(m.units).name AS name,
                         generate_subscripts(m.units, 1) AS pos) u
),
b_parsed AS (
    SELECT b.*,
           string_split(patient_raw, ' ') AS tok,
           CASE
             WHEN regexp_full_match(appointment_time,
                  '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
               THEN try_cast(regexp_replace(appointment_time,
                  '^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})', '\3-\2-\1') AS TIMESTAMP)
             WHEN regexp_full_match(appointment_time,
                  '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
               THEN try_cast(appointment_time AS TIMESTAMP)
           END AS appointment_ts
    FROM bookings b, params p
    WHERE b.export_date = p.as_of
      AND regexp_extract(regexp_extract(b.source_file, '[^/]*$'), '^[^-]*')
          IN (SELECT cabinet_id FROM cabinets WHERE in_scope)
      AND NOT coalesce(regexp_matches(b.branch, 'Максимум|Итог|Среднее|Количество', 'i'), false)
),
b_rows AS (
    SELECT CASE WHEN len(tok) >= 4
                THEN upper(tok[2] || ' ' || tok[3] || ' ' || replace(tok[4], ',', '')) END
             AS patient_key,
           CAST(appointment_ts AS DATE) AS booking_date,
           branch, cabinet, appointment_ts, status, source_file, row_no
    FROM b_parsed
),
b_first AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY patient_key, booking_date
                                       ORDER BY source_file, row_no) AS rn
        FROM b_rows r, params p
        WHERE r.patient_key IS NOT NULL
          AND r.booking_date BETWEEN p.period_start AND p.as_of
    ) WHERE rn = 1
),
clean_b AS (
    SELECT patient_key, booking_date,
           CASE WHEN status = 'Неявка' AND booking_date < p.as_of THEN 'no_show'
                ELSE 'valid' END AS role,
           branch, cabinet, appointment_ts,
           CASE WHEN status = 'Неявка' AND booking_date >= p.as_of THEN 'Запланирован'
                ELSE status END AS status,
           source_file, row_no
    FROM b_first, params p
    WHERE (status = 'Неявка' AND booking_date < p.as_of)
       OR (status IS NOT NULL AND status NOT IN ('Запись отменена', 'Запись перенесена'))
),
rx_rows AS (
    SELECT u.department, u.unit, u.unit_pos, x.source_file, x.row_no,
           upper(x.patient_name) AS patient_key,
           CAST(CASE
             WHEN regexp_full_match(x.issue_date,
                  '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
               THEN try_cast(regexp_replace(x.issue_date,
                  '^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})', '\3-\2-\1') AS TIMESTAMP)
             WHEN regexp_full_match(x.issue_date,
                  '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
               THEN try_cast(x.issue_date AS TIMESTAMP)
           END AS DATE) AS issue_date,
           x.snils, x.doctor_name, x.category_code
    FROM prescriptions x
    JOIN units u
      ON u.unit = regexp_replace(regexp_extract(x.source_file, '[^/]*$'), '(-[0-9]+)?\.xlsx$', '')
    , params p
    WHERE x.export_date = p.as_of
),
clean_rx AS (
    SELECT department, patient_key, issue_date, unit, unit_pos, snils, doctor_name,
           category_code, source_file, row_no
    FROM (
        SELECT r.*, row_number() OVER (PARTITION BY department, patient_key, issue_date
                                       ORDER BY unit_pos, source_file, row_no) AS rn
        FROM rx_rows r, params p
        WHERE r.patient_key IS NOT NULL
          AND r.issue_date BETWEEN p.period_start AND p.as_of
    ) WHERE rn = 1
),
closed AS (
    SELECT r.*, EXISTS (SELECT 1 FROM clean_b b
                        WHERE b.role = 'valid' AND b.patient_key = r.patient_key
                          AND b.booking_date = r.issue_date) AS compliant
    FROM clean_rx r, params p
    WHERE r.issue_date < p.as_of
),
unit_rates AS (
    SELECT unit, count(*) AS total, count(*) FILTER (WHERE compliant) AS compliant,
           CAST(round_even(100 * count(*) FILTER (WHERE compliant) / count(*), 0) AS BIGINT) AS pct
    FROM closed GROUP BY unit
),
divisions AS (
    SELECT CASE WHEN regexp_matches(unit, '^ОСП [0-9]') THEN substr(unit, 1, 5)
                WHEN starts_with(unit, 'ЦАОП') THEN 'ЦАОП'
                WHEN starts_with(unit, 'Ленинградская') THEN 'Ленинградская 9'
                ELSE '0' END AS division,
           total, compliant
    FROM unit_rates
),
dashboard AS (
    SELECT division, total, compliant,
           CAST(round_even(compliant / total * 100, 0) AS BIGINT) AS pct
    FROM (
        SELECT division, CAST(sum(total) AS BIGINT) AS total,
               CAST(sum(compliant) AS BIGINT) AS compliant
        FROM divisions GROUP BY division
        UNION ALL
        SELECT 'TOTAL', CAST(coalesce(sum(total), 0) AS BIGINT),
               CAST(coalesce(sum(compliant), 0) AS BIGINT)
        FROM divisions
    )
)
