WITH lines AS (
    SELECT string_split(regexp_replace(line_text, '^\s+|\s+$', '', 'g'), ',') AS fields FROM event_file_lines
)
SELECT fields[2] AS event_type, count(*) AS event_count FROM lines WHERE len(fields) >= 4 AND fields[2] <> '' GROUP BY 1
