SELECT category_code, count(*) AS total, count(*) FILTER (WHERE compliant) AS compliant,
       CAST(round_even(100 * count(*) FILTER (WHERE compliant) / count(*), 0) AS BIGINT) AS pct
FROM closed GROUP BY category_code
