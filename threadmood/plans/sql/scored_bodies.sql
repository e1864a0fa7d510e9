-- Each distinct body under the saved model.
-- uses: cleaned_bodies
WITH sums AS (
    SELECT body, sum(pos_weight) AS pos_sum, sum(neg_weight) AS neg_sum, count(*) AS n_known
    FROM (SELECT body, unnest(terms) AS term FROM cleaned_bodies) JOIN model_terms USING (term)
    GROUP BY body
)
SELECT body, coalesce(n_known, 0) AS n_known,
       coalesce(pos_sum, 0) - 2 AS pos_margin, coalesce(neg_sum, 0) - 2 AS neg_margin,
       1 / (1 + exp(-pos_margin)) AS p_pos, 1 / (1 + exp(-neg_margin)) AS p_neg,
       (p_pos > 0.2)::INT AS pos, (p_neg > 0.25)::INT AS neg
FROM cleaned_bodies LEFT JOIN sums USING (body)
