-- history
WITH mondays AS (SELECT * FROM unit_rates WHERE isodow(as_of) = 1),
pairs AS (
    SELECT DISTINCT a.as_of FROM mondays a JOIN mondays b ON b.as_of = a.as_of - 7
)
SELECT coalesce(c.as_of, p.as_of + 7) AS as_of, coalesce(c.unit, p.unit) AS unit,
       c.total, c.pct, p.total AS prev_total, p.pct AS prev_pct, c.pct - p.pct AS delta
FROM (SELECT * FROM mondays WHERE as_of IN (SELECT as_of FROM pairs)) c
FULL OUTER JOIN (SELECT * FROM mondays WHERE as_of + 7 IN (SELECT as_of FROM pairs)) p
  ON c.unit = p.unit AND p.as_of + 7 = c.as_of
