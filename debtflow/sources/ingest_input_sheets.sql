-- Long values from the latest file of each (entity, scenario); within it the
-- last line of each catalog series; cells that are decimal numbers only.
WITH coded AS (
    SELECT *, regexp_replace(variable, '^\s+|\s+$', '', 'g') AS code
    FROM sheet_rows
),
latest_file AS (
    SELECT entity, scenario, arg_max(file_name, (delivered_at, file_name)) AS file_name
    FROM sheet_rows
    GROUP BY entity, scenario
),
in_file AS (
    SELECT c.*
    FROM coded c
    JOIN latest_file f USING (entity, scenario, file_name)
    WHERE c.code IN (SELECT variable FROM series_catalog)
),
last_line AS (
    SELECT * FROM in_file
    QUALIFY line_no = max(line_no) OVER (PARTITION BY entity, scenario, code)
),
cells AS (
    UNPIVOT (SELECT * EXCLUDE (variable) FROM last_line)
    ON COLUMNS('^y[0-9]{4}$') INTO NAME year_col VALUE cell
),
parsed AS (
    SELECT entity, scenario, code AS variable,
           CAST(substr(year_col, 2) AS INTEGER) AS year,
           regexp_replace(cell, '^\s+|\s+$', '', 'g') AS cell,
           file_name
    FROM cells
)
SELECT entity, scenario, variable, year, CAST(cell AS DOUBLE) AS value, file_name
FROM parsed
WHERE regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
