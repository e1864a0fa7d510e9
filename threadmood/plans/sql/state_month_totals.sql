-- uses: scored_pairs, us_states
SELECT coalesce(region, 'all') AS state, coalesce(period, 'all') AS month, count(*) AS n_comments,
       100 * sum(pos) / count(*) AS positive, 100 * sum(neg) / count(*) AS negative
FROM (
    SELECT if(state IN (SELECT state FROM us_states), state, 'other') AS region,
           coalesce(left(date::TEXT, 7), 'unknown') AS period, pos, neg
    FROM scored_pairs
)
GROUP BY CUBE (region, period) HAVING count(*) > 0
