-- The area by the rank-sum formula, with tied margins sharing their mean rank.
-- uses: labeled_margins
SELECT target, count(*) FILTER (label = 1) AS n_ones, count(*) FILTER (label = 0) AS n_zeros,
       (sum(label * mean_rank) - n_ones * (n_ones + 1) / 2) / nullif(n_ones * n_zeros, 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY target ORDER BY margin NULLS LAST)
              + (count(*) OVER (PARTITION BY target, margin) - 1) / 2 AS mean_rank
    FROM labeled_margins
)
GROUP BY target
