-- uses: roc_points, scored_pairs
WITH best AS (
    SELECT target, margin, 2 * tp / (tp + fp + ones) AS f1
    FROM (SELECT *, max(tp) OVER (PARTITION BY target) AS ones FROM roc_points)
    WHERE point > 0 AND ones > 0
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY f1 DESC, margin DESC) = 1
), corpus AS (
    SELECT unnest(['positive', 'negative']) AS target, unnest([pos, neg]) AS flag,
           round(unnest([pos_margin, neg_margin]), 6) AS margin
    FROM scored_pairs
)
SELECT target, 1 / (1 + exp(-best.margin)) AS threshold, f1, count(flag) AS n_comments,
       100 * avg(flag) AS rate_now, 100 * avg((corpus.margin >= best.margin)::INT) AS rate_tuned
FROM best LEFT JOIN corpus USING (target) GROUP BY ALL
