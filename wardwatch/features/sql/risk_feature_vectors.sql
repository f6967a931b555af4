WITH used AS (
    SELECT * FROM labelled_events
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND event_location IS NOT NULL AND severity IS NOT NULL
), listed AS (
    SELECT *,
        (SELECT list(v ORDER BY n DESC, v) FROM (SELECT event_type AS v, count(*) AS n FROM used GROUP BY 1)) AS types,
        (SELECT list(v ORDER BY n DESC, v) FROM (SELECT event_location AS v, count(*) AS n FROM used GROUP BY 1)) AS places,
        (SELECT list(v ORDER BY n DESC, v) FROM (SELECT severity AS v, count(*) AS n FROM used GROUP BY 1)) AS grades
    FROM used
), vectors AS (
    SELECT row_no,
        [floor(epoch(event_time)), DATE '2025-04-01' - event_time::DATE, hour(event_time), dayofweek(event_time) + 1,
            month(event_time)]::DOUBLE[]
        || [(v = event_type)::DOUBLE FOR v IN array_pop_back(types)]
        || [(v = event_location)::DOUBLE FOR v IN array_pop_back(places)]
        || [(v = severity)::DOUBLE FOR v IN array_pop_back(grades)] AS dense
    FROM listed
)
SELECT row_no, len(dense)::INT AS vector_size, [i::INT FOR i IN range(len(dense)) IF dense[i + 1] <> 0] AS positions,
    [x FOR x IN dense IF x <> 0] AS entries
FROM vectors
