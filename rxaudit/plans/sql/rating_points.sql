SELECT level, name, pct,
       CAST(CASE WHEN pct IS NULL THEN NULL WHEN pct < 40 THEN 0 WHEN pct < 60 THEN 1
                 WHEN pct <= 70 THEN 3 ELSE 5 END AS INTEGER) AS points
FROM (SELECT 'unit' AS level, unit AS name, pct FROM unit_rates
      UNION ALL SELECT 'division', division, pct FROM dashboard)
