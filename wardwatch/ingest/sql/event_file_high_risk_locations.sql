WITH lines AS (
    SELECT string_split(regexp_replace(line_text, '^\s+|\s+$', '', 'g'), ',') AS fields FROM event_file_lines
)
SELECT fields[4] AS event_location, count(*) AS event_count, (rank() OVER (ORDER BY count(*) DESC))::INT AS rank_no
FROM lines
WHERE fields[4] <> ''
GROUP BY 1
