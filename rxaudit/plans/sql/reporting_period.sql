-- standalone
SELECT as_of, CAST(date_trunc('week', as_of - 1) AS DATE) AS period_start,
       CAST(as_of - 1 AS DATE) AS closed_end, as_of AS period_end
FROM (SELECT export_date AS as_of FROM bookings UNION SELECT export_date FROM prescriptions)
