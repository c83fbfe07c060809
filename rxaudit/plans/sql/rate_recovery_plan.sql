-- Brute force: try every extra count k from 0 to total - compliant.
SELECT u.unit, u.pct, b.points,
       CASE b.points WHEN 0 THEN 1 WHEN 1 THEN 3 WHEN 3 THEN 5 END AS next_points,
       CASE WHEN b.points < 5 THEN (
           SELECT min(k) FROM range(0, u.total - u.compliant + 1) t(k)
           WHERE round_even(100 * (u.compliant + k) / u.total, 0)
                 >= CASE b.points WHEN 0 THEN 40 WHEN 1 THEN 60 ELSE 71 END) END AS needed
FROM unit_rates u,
     LATERAL (SELECT CAST(CASE WHEN u.pct < 40 THEN 0 WHEN u.pct < 60 THEN 1
                               WHEN u.pct <= 70 THEN 3 ELSE 5 END AS INTEGER) AS points) b
