-- Every line of both dumps with its fields, which are null unless the line is a JSON object.
WITH lines AS (
    SELECT 'comment' AS kind, line_id, raw_line FROM comment_dump
    UNION ALL
    SELECT 'submission', line_id, raw_line FROM submission_dump
), documents AS (
    SELECT kind, line_id, try_cast(raw_line AS JSON) AS doc FROM lines
), fields AS (
    SELECT kind, line_id, coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
           doc ->> 'id' AS id, doc ->> 'body' AS body, doc ->> 'link_id' AS link_id,
           doc ->> 'author_flair_text' AS author_flair_text, doc ->> 'title' AS title,
           doc ->> 'created_utc' AS created_utc, doc ->> 'gilded' AS gilded,
           doc ->> 'score' AS score, doc ->> 'retrieved_on' AS retrieved_on
    FROM documents
)
SELECT * REPLACE (
    try_cast(regexp_extract(created_utc, '^-?[0-9]+$') AS BIGINT) AS created_utc,
    try_cast(regexp_extract(gilded, '^-?[0-9]+$') AS BIGINT) AS gilded,
    try_cast(regexp_extract(score, '^-?[0-9]+$') AS BIGINT) AS score,
    try_cast(regexp_extract(retrieved_on, '^-?[0-9]+$') AS BIGINT) AS retrieved_on
)
FROM fields
