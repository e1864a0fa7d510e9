-- uses: tokenized_bodies
SELECT c.id, array_to_string(t.tokens, ' ') AS tokens, len(t.tokens)::INT AS n_tokens
FROM forum_comments c LEFT JOIN tokenized_bodies t USING (body)
