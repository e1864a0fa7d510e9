-- uses: sanitized_bodies
SELECT id, parsed_text, unigrams, bigrams, trigrams
FROM forum_comments LEFT JOIN sanitized_bodies USING (body)
