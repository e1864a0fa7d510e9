-- uses: labeled_margins
WITH trials AS (
    SELECT *, chance > threshold_pct / 100 AS flagged
    FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM labeled_margins)
)
SELECT target, threshold_pct,
       count(*) FILTER (flagged AND label = 1) AS tp, count(*) FILTER (flagged AND label = 0) AS fp,
       count(*) FILTER (NOT flagged AND label = 1) AS fn,
       count(*) FILTER (NOT flagged AND label = 0) AS tn,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       threshold_pct = if(target = 'positive', 20, 25) AS in_use
FROM trials GROUP BY target, threshold_pct
