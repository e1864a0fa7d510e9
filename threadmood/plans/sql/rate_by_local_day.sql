-- uses: scored_pairs
SELECT if(year(local) >= 1, local::DATE, NULL) AS date, count(*) AS n_comments,
       100 * sum(pos) / count(*) AS positive, 100 * sum(neg) / count(*) AS negative
FROM (
    SELECT timezone('America/New_York', to_timestamp(if(date IS NULL, NULL, time))) AS local,
           pos, neg
    FROM scored_pairs
)
GROUP BY ALL
