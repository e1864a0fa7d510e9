-- uses: rate_by_comment_score, rate_by_submission_score
SELECT score_kind, n_points, if(isnan(p), NULL, p) AS corr_positive,
       if(isnan(n), NULL, n) AS corr_negative
FROM (
    SELECT 'comment_score' AS score_kind, count(comment_score) AS n_points,
           corr(comment_score, positive) AS p, corr(comment_score, negative) AS n
    FROM rate_by_comment_score
    UNION ALL
    SELECT 'submission_score', count(submission_score),
           corr(submission_score, positive), corr(submission_score, negative)
    FROM rate_by_submission_score
)
