-- uses: daily_series, state_map_vertices, rate_by_submission_score, rate_by_comment_score
-- uses: scored_pairs
SELECT 'map' AS plot, vertex_id::TEXT AS x, positive, negative, difference FROM state_map_vertices
UNION ALL
SELECT 'time', date::TEXT, positive, negative, NULL FROM daily_series
UNION ALL
SELECT 'story_score', submission_score::TEXT, positive, negative, NULL
FROM rate_by_submission_score WHERE submission_score IS NOT NULL
UNION ALL
SELECT 'comment_score', comment_score::TEXT, positive, negative, NULL
FROM rate_by_comment_score WHERE comment_score IS NOT NULL
UNION ALL
SELECT 'gilded', 'not_gilded', 100 * avg(pos), 100 * avg(neg), NULL
FROM scored_pairs WHERE gilded <= 0
UNION ALL
SELECT 'gilded', 'gilded', 100 * avg(pos), 100 * avg(neg), NULL FROM scored_pairs WHERE gilded > 0
