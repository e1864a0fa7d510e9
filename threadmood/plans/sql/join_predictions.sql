-- uses: scored_pairs
SELECT id, a.state, a.time, a.gilded, a.title, a.comment_score, a.story_score, a.pos, b.neg
FROM scored_pairs a JOIN scored_pairs b USING (id)
