-- Files a run takes in, in name order, with the run's file count.
SELECT path, file_name, CAST(row_number() OVER (ORDER BY file_name, path) - 1 AS INTEGER) AS position,
       CAST(count(*) OVER () AS INTEGER) AS source_files_count
FROM workbook_files WHERE ends_with(file_name, '.xls')
