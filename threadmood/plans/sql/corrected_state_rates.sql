-- uses: state_shares, threshold_metrics
SELECT state, target, n AS n_comments, 100 * share AS rate,
       if(tpr > fpr, 100 * least(greatest((share - fpr) / (tpr - fpr), 0), 1), NULL) AS corrected
FROM state_shares JOIN (
    SELECT target, recall AS tpr, fp / nullif(fp + tn, 0) AS fpr FROM threshold_metrics WHERE in_use
) USING (target)
