-- uses: roc_points
SELECT target, point, 1 / (1 + exp(-margin)) AS threshold, tp, fp,
       tp / nullif(max(tp) OVER (PARTITION BY target), 0) AS tpr,
       fp / nullif(max(fp) OVER (PARTITION BY target), 0) AS fpr
FROM roc_points
