SELECT m.department || ' - нет записи в кабинет выписки рецептов на ' || CAST(p.as_of AS VARCHAR) || '.xlsx'
         AS file_name,
       'R1' AS report, m.department,
       (SELECT count(*) FROM clean_rx r
        WHERE r.department = m.department AND r.issue_date = p.as_of
          AND NOT EXISTS (SELECT 1 FROM clean_b b WHERE b.role = 'valid' AND b.patient_key = r.patient_key))
         AS n_rows
FROM unit_manifest m, params p
UNION ALL
SELECT 'Не проставлена явка о приеме, но выписан рецепт.xlsx', 'R2', NULL,
       (SELECT count(*) FROM clean_b b JOIN clean_rx r
          ON r.patient_key = b.patient_key AND r.issue_date = b.booking_date
        WHERE b.role = 'no_show')
UNION ALL
SELECT 'Свод по выписанным рецептам не по регламенту ' || CAST(p.period_start AS VARCHAR) || '_'
         || CAST(p.as_of - 1 AS VARCHAR) || '.xlsx', 'R3', NULL, (SELECT count(*) FROM unit_rates)
FROM params p
UNION ALL
SELECT 'agg_22.xlsx', 'R4', NULL, (SELECT count(*) + 1 FROM dashboard)
