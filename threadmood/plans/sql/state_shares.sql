-- Per recognized state and target, the number of scored rows and the flagged share of them.
-- uses: scored_pairs, us_states
SELECT state, unnest(['positive', 'negative']) AS target, n, unnest(shares) AS share
FROM (
    SELECT state, count(*) AS n, [avg(pos), avg(neg)] AS shares
    FROM scored_pairs JOIN us_states USING (state) GROUP BY state
)
