-- uses: scored_pairs, cleaned_bodies
SELECT left(date::TEXT, 7) AS month, count(*) AS n_comments, sum(len(terms))::BIGINT AS n_terms,
       sum(p.n_known)::BIGINT AS n_known, 100 * sum(p.n_known) / nullif(n_terms, 0) AS coverage,
       count(*) FILTER (p.n_known = 0) AS n_blind
FROM scored_pairs p JOIN cleaned_bodies USING (body) GROUP BY month
