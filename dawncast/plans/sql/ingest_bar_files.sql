WITH files AS (
    SELECT file_id, instrument_id, fetched_at,
           list_transform(
               string_split(replace(ltrim(body, chr(65279)), chr(13) || chr(10), chr(10)), chr(10)),
               lambda line: list_transform(string_split(lower(line), ','), lambda cell: trim(cell, ' '))
           ) AS lines
    FROM bar_files
), listed AS (
    SELECT * EXCLUDE (lines), lines[1] AS heading, unnest(lines) AS cells, generate_subscripts(lines, 1) AS line_no
    FROM files
    WHERE list_has_all(lines[1], ['open', 'high', 'low', 'close', 'volume'])
), picked AS (
    SELECT *, try_cast(cells[1] AS DATE) AS trade_date,
           list_transform(['open', 'high', 'low', 'close', 'volume'], lambda f: cells[list_position(heading, f)]) AS texts
    FROM listed
    WHERE len(cells) = len(heading) AND regexp_full_match(cells[1], '\d{4}-\d\d-\d\d')
), good AS (
    SELECT *, list_transform(texts, lambda t: if(isfinite(try_cast(t AS DOUBLE)), try_cast(t AS DOUBLE), NULL)) AS v
    FROM picked
    WHERE trade_date IS NOT NULL AND list_bool_and(list_transform(
        texts, lambda t: regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|null|nan|-?inf|')
    ))
)
SELECT instrument_id, trade_date, v[1] AS open_price, v[2] AS high_price, v[3] AS low_price, v[4] AS close_price,
       v[5] AS volume, fetched_at, file_id
FROM good
QUALIFY row_number() OVER (PARTITION BY instrument_id, trade_date ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1
