SELECT cabinet, count(*) AS n_bookings, count(*) FILTER (WHERE status = 'Неявка') AS n_no_shows,
       CAST(round_even(100 * count(*) FILTER (WHERE status = 'Неявка') / count(*), 0) AS BIGINT) AS pct
FROM b_first, params p WHERE booking_date < p.as_of GROUP BY cabinet
