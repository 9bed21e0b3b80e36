, typed_cells AS (
    SELECT *,
        if(regexp_full_match(cell, '[+-]?[0-9]+'), try_cast(cell AS BIGINT), NULL) AS as_integer,
        if(
            regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(cell AS DOUBLE)),
            try_cast(cell AS DOUBLE), NULL
        ) AS as_number,
        if(regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND cell >= '0001', try_cast(cell AS DATE), NULL) AS as_date,
        list_position(header, column_name) = position AS is_first
    FROM (
        SELECT object_name, record_no, header, generate_subscripts(header, 1) AS position,
            unnest(header) AS column_name, unnest(vals) AS cell
        FROM file_rows
    )
)
