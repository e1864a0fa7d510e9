-- uses: cleaned_bodies
SELECT id, coalesce(array_to_string(unigrams || bigrams, ' '), '') AS terms
FROM forum_comments LEFT JOIN cleaned_bodies USING (body)
