-- uses: scored_pairs, cleaned_bodies
SELECT id, submission_id, state, time, gilded, title, comment_score, story_score,
       array_to_string(unigrams || bigrams, ' ') AS terms
FROM scored_pairs JOIN cleaned_bodies USING (body)
