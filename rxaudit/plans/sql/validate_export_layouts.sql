-- standalone
WITH rows AS (
    SELECT *,
           CASE WHEN starts_with(source_file, 'raw/appt/') THEN 'booking'
                WHEN starts_with(source_file, 'raw/rx/') THEN 'prescription'
                WHEN starts_with(source_file, 'raw/register/') THEN 'register' END AS layout,
           len(list_filter(cells, lambda x: x IS NOT NULL)) > 0 AS non_empty
    FROM export_cells
),
marked AS (
    SELECT *, max(CASE WHEN non_empty THEN row_no END) OVER (PARTITION BY source_file) AS last_row
    FROM rows
)
SELECT source_file, layout,
       coalesce(bool_or(row_no = 1 AND CASE layout
           WHEN 'booking' THEN coalesce(cells[1] = 'Подразделение' AND cells[3] = 'Кабинет'
                AND cells[8] = 'ФИО пациента' AND cells[11] = 'Время приема по записи'
                AND cells[15] = 'Отметка о приеме', false)
           WHEN 'prescription' THEN coalesce(cells[3] = 'Серия и номер' AND cells[4] = 'Дата выписки'
                AND cells[5] = 'ФИО врача' AND cells[9] = 'СНИЛС' AND cells[12] = 'ФИО пациента', false)
           WHEN 'register' THEN coalesce(cells[1] = 'Отделение' AND cells[3] = 'Дата выписки'
                AND cells[5] = 'СНИЛС' AND cells[6] = 'ФИО пациента', false)
           END), false) AS header_ok,
       count(*) FILTER (WHERE non_empty AND CASE layout
           WHEN 'booking' THEN row_no BETWEEN 4 AND last_row - 4
           WHEN 'prescription' THEN row_no BETWEEN 13 AND last_row - 18
           WHEN 'register' THEN row_no >= 2 END) AS n_data_rows,
       CAST(max(len(cells)) AS INTEGER) AS max_width
FROM marked GROUP BY source_file, layout
