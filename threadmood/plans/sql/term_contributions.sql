-- uses: scored_pairs, cleaned_bodies
SELECT term, count(pos) AS n_comments,
       coalesce(sum(pos - (1 / (1 + exp(pos_weight - pos_margin)) > 0.2)::INT), 0)::BIGINT
           AS pos_effect,
       coalesce(sum(neg - (1 / (1 + exp(neg_weight - neg_margin)) > 0.25)::INT), 0)::BIGINT
           AS neg_effect
FROM model_terms LEFT JOIN (
    SELECT unnest(terms) AS term, pos, neg, pos_margin, neg_margin
    FROM scored_pairs JOIN cleaned_bodies USING (body)
) USING (term)
GROUP BY term
