-- The scored rows with a recognized state and a trustworthy date.
-- uses: scored_pairs, us_states
SELECT state, date, pos, neg
FROM scored_pairs JOIN us_states USING (state) WHERE date <> DATE '2018-12-31'
