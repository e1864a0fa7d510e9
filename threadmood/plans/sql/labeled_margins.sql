-- Per target and labeled row, its label and the saved model's margin; a null row keeps each target.
-- uses: labeled_comments, scored_bodies
SELECT unnest(['positive', 'negative']) AS target, unnest([positive, negative]) AS label,
       round(coalesce(unnest([pos_margin, neg_margin]), -2), 6) AS margin,
       coalesce(unnest([p_pos, p_neg]), 1 / (1 + exp(2))) AS chance
FROM labeled_comments LEFT JOIN scored_bodies USING (body)
UNION ALL
SELECT unnest(['positive', 'negative']), NULL, NULL, NULL
