WITH
-- include csv_files
SELECT object_name, record_no, if(len(cells) > len(header), 'overlong', 'short') AS problem,
    len(header)::INTEGER AS expected_cells, cells
FROM records WHERE len(cells) != len(header)
UNION ALL
SELECT object_name, 0, problem, NULL, NULL FROM files WHERE problem IS NOT NULL
