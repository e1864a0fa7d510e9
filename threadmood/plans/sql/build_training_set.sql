-- uses: labeled_comments, cleaned_bodies
SELECT id, coalesce(array_to_string(unigrams || bigrams, ' '), '') AS terms, positive, negative
FROM labeled_comments LEFT JOIN cleaned_bodies USING (body)
