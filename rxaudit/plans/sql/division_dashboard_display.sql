SELECT CAST(row_number() OVER (ORDER BY kind, division) AS INTEGER) AS position, division, value
FROM (
    SELECT CASE WHEN division = 'TOTAL' THEN 1 ELSE 0 END AS kind, division,
           CAST(pct AS VARCHAR) AS value
    FROM dashboard
    UNION ALL
    SELECT 2, 'Период', 'c ' || CAST(p.period_start AS VARCHAR) || ' по ' || CAST(p.as_of - 1 AS VARCHAR)
    FROM params p
)
