-- uses: scored_pairs, us_states
SELECT state, 100 * sum(pos) / count(*) AS positive, 100 * sum(neg) / count(*) AS negative
FROM scored_pairs JOIN us_states USING (state) GROUP BY ALL
