-- standalone
WITH units AS (SELECT unnest(units).name AS unit FROM unit_manifest),
rows AS (
    SELECT DISTINCT x.source_file, x.row_no,
           CASE
             WHEN regexp_replace(regexp_extract(x.source_file, '[^/]*$'), '(-[0-9]+)?\.xlsx$', '')
                  NOT IN (SELECT unit FROM units) THEN 'unknown_unit'
             WHEN x.patient_name IS NULL THEN 'no_key'
             WHEN NOT coalesce(
                    (regexp_full_match(x.issue_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
                     AND try_cast(regexp_replace(x.issue_date, '^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})', '\3-\2-\1') AS TIMESTAMP) IS NOT NULL)
                 OR (regexp_full_match(x.issue_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
                     AND try_cast(x.issue_date AS TIMESTAMP) IS NOT NULL), false) THEN 'bad_date'
             WHEN x.snils IS NULL
                  OR NOT regexp_full_match(regexp_replace(x.snils, '[- ]', '', 'g'), '[0-9]{11}') THEN 'bad_snils'
           END AS reason
    FROM prescriptions x
)
SELECT * FROM rows WHERE reason IS NOT NULL
