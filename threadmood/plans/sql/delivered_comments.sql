-- uses: dump_records
SELECT id, body, link_id, author_flair_text, created_utc, gilded, score, retrieved_on
FROM dump_records WHERE kind = 'comment' AND id IS NOT NULL
