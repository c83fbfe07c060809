-- standalone
WITH parsed AS (
    SELECT serial_no, export_date, CAST(CASE
             WHEN regexp_full_match(issue_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
               THEN try_cast(regexp_replace(issue_date, '^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})', '\3-\2-\1') AS TIMESTAMP)
             WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
               THEN try_cast(issue_date AS TIMESTAMP)
           END AS DATE) AS day
    FROM prescriptions
), lines AS (
    SELECT serial_no, min(day) AS issue_date, min(export_date) AS first_export_date
    FROM parsed WHERE day IS NOT NULL GROUP BY serial_no
)
SELECT serial_no, issue_date, first_export_date,
       CAST(first_export_date - issue_date AS INTEGER) AS lag_days
FROM lines
WHERE issue_date < CAST(date_trunc('week', first_export_date - 1) AS DATE)
