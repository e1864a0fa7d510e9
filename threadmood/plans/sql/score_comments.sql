-- uses: scored_pairs
SELECT id, submission_id, state, time, gilded, title, comment_score, story_score,
       pos, neg, p_pos, p_neg
FROM scored_pairs
