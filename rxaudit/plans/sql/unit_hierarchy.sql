-- standalone
SELECT m.department_pos, m.department, u.name AS unit,
       CAST(row_number() OVER (ORDER BY m.department_pos, u.pos) AS INTEGER) AS unit_pos,
       CASE WHEN regexp_matches(u.name, '^ОСП [0-9]') THEN substr(u.name, 1, 5)
            WHEN starts_with(u.name, 'ЦАОП') THEN 'ЦАОП'
            WHEN starts_with(u.name, 'Ленинградская') THEN 'Ленинградская 9'
            ELSE '0' END AS division
FROM unit_manifest m,
     LATERAL (SELECT unnest(m.units).name AS name, generate_subscripts(m.units, 1) AS pos) u
