-- history
SELECT as_of, division, total, compliant, pct FROM dashboard
