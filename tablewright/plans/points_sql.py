"""DuckDB reference query for parsing the point export."""

PARSED_POINTS = r"""
WITH lines AS (SELECT line_no, regexp_replace(line_text, '\r\z', '') AS line FROM point_lines),
split AS (
    SELECT line_no, [regexp_replace(trim(f, ' '), '(?s)\A"(.*)"\z', '\1') FOR f IN string_split(line, ',')] AS fields
    FROM lines WHERE line NOT IN ('', 'x,y')
),
parsed AS (
    SELECT *, [if(regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(f AS DOUBLE)),
                  try_cast(f AS DOUBLE), NULL) FOR f IN fields] AS numbers
    FROM split
),
assessed AS (
    SELECT *, len(fields) = 2 AND list_count(numbers) + len([f FOR f IN fields IF f IN ('', 'NA', 'NaN')]) = 2 AS sound
    FROM parsed
)
SELECT line_no, if(sound, numbers[1], NULL) AS x, if(sound, numbers[2], NULL) AS y,
       CASE WHEN NOT sound THEN 'malformed' WHEN list_count(numbers) = 2 THEN 'ok' ELSE 'incomplete' END AS status
FROM assessed
"""
