-- uses: dump_records
SELECT id, title, score, created_utc, retrieved_on
FROM dump_records WHERE kind = 'submission' AND id IS NOT NULL
