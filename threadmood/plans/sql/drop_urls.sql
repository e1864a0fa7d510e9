-- uses: tokenized_bodies, cleaned_bodies
SELECT id, array_to_string(c.tokens, ' ') AS tokens, (len(t.tokens) - len(c.tokens))::INT AS n_urls
FROM forum_comments
LEFT JOIN tokenized_bodies t USING (body)
LEFT JOIN cleaned_bodies c USING (body)
