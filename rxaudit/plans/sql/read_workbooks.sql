-- standalone
SELECT source_file, row_no,
       list_slice(cells, 1, list_max(list_transform(cells, lambda x, i: CASE WHEN x IS NULL THEN 0 ELSE i END))) AS cells
FROM export_cells
WHERE len(list_filter(cells, lambda x: x IS NOT NULL)) > 0
