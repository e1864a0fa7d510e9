-- uses: scored_pairs
WITH titles AS (
    SELECT title, count(*) AS n_comments, sum(pos) AS n_pos, sum(neg) AS n_neg
    FROM scored_pairs WHERE title IS NOT NULL GROUP BY title
), candidates AS (
    SELECT 'positive' AS ranking, title, n_comments, 100 * n_pos / n_comments AS rate FROM titles
    UNION ALL SELECT 'negative', title, n_comments, 100 * n_neg / n_comments FROM titles
)
SELECT ranking,
       row_number() OVER (
           PARTITION BY ranking ORDER BY rate DESC, n_comments DESC, title
       )::INT AS rank,
       title, n_comments, rate
FROM candidates QUALIFY rank <= 10
