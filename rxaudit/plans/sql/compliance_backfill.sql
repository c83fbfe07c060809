-- history
SELECT as_of, unit, total, compliant, pct FROM unit_rates
