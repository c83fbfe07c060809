-- standalone
WITH rows AS (
    SELECT *, max(row_no) OVER (PARTITION BY source_file) AS last_row
    FROM export_cells
    WHERE starts_with(source_file, 'raw/appt/')
      AND len(list_filter(cells, lambda x: x IS NOT NULL)) > 0
)
SELECT source_file, row_no, cells[1] AS branch, cells[3] AS cabinet, cells[8] AS patient_raw,
       cells[11] AS appointment_time, cells[15] AS status
FROM rows WHERE row_no >= 4 AND row_no <= last_row - 4
