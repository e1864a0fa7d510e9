-- uses: scored_pairs
SELECT comment_score,
       100 * sum(pos) / count(*) AS positive, 100 * sum(neg) / count(*) AS negative
FROM scored_pairs GROUP BY ALL
