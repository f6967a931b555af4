SELECT event_type, count(*) AS event_count, 100 * count(*) / sum(count(*)) OVER () AS share_percent,
    (row_number() OVER (ORDER BY count(*) DESC, event_type))::INT AS rank_no
FROM labelled_events
WHERE event_type IS NOT NULL
GROUP BY event_type
