-- uses: tokenized_bodies
SELECT c.id, array_to_string(t.restored, ' ') AS tokens,
       len([i FOR i IN range(1, len(t.tokens) + 1) IF t.tokens[i] <> t.restored[i]])::INT
           AS n_restored
FROM forum_comments c LEFT JOIN tokenized_bodies t USING (body)
