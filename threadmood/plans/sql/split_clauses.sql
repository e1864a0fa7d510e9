-- uses: cleaned_bodies
SELECT id, clause_no::INT AS clause_no, array_to_string(words, ' ') AS clause,
       len(words)::INT AS n_words
FROM (
    SELECT id, unnest(range(len(clauses))) AS clause_no, unnest(clauses) AS words
    FROM forum_comments JOIN cleaned_bodies USING (body)
)
