-- uses: six_reports
WITH cells AS (
    SELECT report AS factor, unnest(['positive', 'negative']) AS target, n_comments AS n,
           round(unnest([positive, negative]) * n_comments / 100) AS flagged
    FROM six_reports WHERE report_key IS NOT NULL
), expected AS (
    SELECT *, n * sum(flagged) OVER whole / sum(n) OVER whole AS due
    FROM cells WINDOW whole AS (PARTITION BY factor, target)
), wanted AS (
    SELECT factor, unnest(['positive', 'negative']) AS target
    FROM unnest(['day', 'state', 'comment_score', 'story_score', 'gilded']) AS factors(factor)
)
SELECT factor, target, coalesce(sum(n), 0)::BIGINT AS n_comments, count(n) AS n_groups,
       CASE WHEN count(n) > 1 AND sum(flagged) NOT IN (0, sum(n))
            THEN sum((flagged - due) ** 2 / due + (flagged - due) ** 2 / (n - due))
       END AS chi_square,
       sqrt(chi_square / n_comments) AS cramers_v
FROM wanted LEFT JOIN expected USING (factor, target)
GROUP BY factor, target
