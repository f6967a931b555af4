-- The columns that the base phrases decide; the labels of the other rules and the score are not stated here.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), phrases AS (
    SELECT doc_id, place,
           word || ' ' || lead(word, 1) OVER in_order || ' ' || lead(word, 2) OVER in_order AS three,
           lead(word, 3) OVER in_order AS fourth
    FROM places WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), found AS (
    SELECT doc_id, place,
           CASE WHEN three = 'under the mit' AND fourth = 'license' THEN 'mit'
                WHEN three = 'apache license version' AND fourth = '2' THEN 'apache-2'
                WHEN three = 'cc by nc' THEN 'cc-by-nc' END AS label
    FROM phrases WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN found USING (doc_id)
GROUP BY ALL
