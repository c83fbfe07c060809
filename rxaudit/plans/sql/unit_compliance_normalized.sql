-- forgiving
SELECT f.unit, f.total, f.compliant, f.pct, coalesce(e.compliant, 0) AS exact_compliant
FROM unit_rates_f f LEFT JOIN unit_rates e ON e.unit = f.unit
