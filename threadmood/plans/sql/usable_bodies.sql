-- The scored bodies that are neither quotes nor marked as sarcasm.
-- uses: scored_bodies
SELECT * FROM scored_bodies
WHERE NOT starts_with(body, '&gt') AND NOT regexp_matches(body, '(^|[\s\v])[/\\]s($|[\s\v.,;:?!)])')
