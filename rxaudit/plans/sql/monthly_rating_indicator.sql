-- standalone
WITH parsed AS (
    SELECT x.*, u.name AS unit,
           regexp_replace(x.issue_date, '^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})', '\3-\2-\1') AS iso
    FROM prescriptions x
    JOIN (SELECT DISTINCT unnest(units).name AS name FROM unit_manifest) u
      ON u.name = regexp_replace(regexp_extract(x.source_file, '[^/]*$'), '(-[0-9]+)?\.xlsx$', '')
),
issued AS (
    SELECT unit, upper(patient_name) AS patient_key,
           CASE WHEN regexp_full_match(iso, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
                THEN CAST(try_cast(iso AS TIMESTAMP) AS DATE) END AS day
    FROM parsed
    QUALIFY row_number() OVER (PARTITION BY serial_no
                               ORDER BY exported_at DESC, source_file DESC, row_no DESC) = 1
),
booked AS (
    SELECT split_part(regexp_extract(source_file, '[^/]*$'), '-', 1) AS cabinet_id,
           string_split(patient_raw, ' ') AS tok, status,
           regexp_replace(appointment_time, '^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})', '\3-\2-\1') AS iso
    FROM bookings
    WHERE patient_raw IS NOT NULL AND appointment_time IS NOT NULL
      AND NOT coalesce(regexp_matches(branch, 'Максимум|Итог|Среднее|Количество', 'i'), false)
    QUALIFY row_number() OVER (PARTITION BY cabinet_id, patient_raw, appointment_time
                               ORDER BY exported_at DESC, source_file DESC, row_no DESC) = 1
),
attended AS (
    SELECT DISTINCT upper(tok[2] || ' ' || tok[3] || ' ' || replace(tok[4], ',', '')) AS patient_key,
           CAST(try_cast(iso AS TIMESTAMP) AS DATE) AS day
    FROM booked
    WHERE cabinet_id IN (SELECT cabinet_id FROM cabinets WHERE in_scope) AND len(tok) >= 4
      AND regexp_full_match(iso, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
      AND status NOT IN ('Неявка', 'Запись отменена', 'Запись перенесена')
),
flagged AS (
    SELECT CAST(date_trunc('month', i.day) AS DATE) AS month, i.unit,
           EXISTS (SELECT 1 FROM attended a WHERE a.patient_key = i.patient_key AND a.day = i.day) AS hit
    FROM issued i
    WHERE i.day < (SELECT max(export_date) FROM prescriptions)
),
counts AS (
    SELECT month, CASE WHEN grouping(unit) = 1 THEN 'TOTAL' ELSE unit END AS unit,
           count(*) AS total, count(*) FILTER (WHERE hit) AS in_cabinet,
           CAST(round_even(100 * count(*) FILTER (WHERE hit) / count(*), 0) AS BIGINT) AS pct
    FROM flagged GROUP BY GROUPING SETS ((month, unit), (month))
)
SELECT *, CASE WHEN pct < 40 THEN 0 WHEN pct < 60 THEN 1 WHEN pct <= 70 THEN 3 ELSE 5 END AS points
FROM counts
