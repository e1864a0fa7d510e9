-- uses: scored_pairs
WITH dated AS (
    SELECT date, title, 100 * (pos - neg) AS net FROM scored_pairs WHERE date != '2018-12-31'
), days AS (
    SELECT date, count(*) AS day_rows, avg(net) AS mean FROM dated GROUP BY date
), compared AS (
    SELECT d.date, day_rows, mean, avg(net) AS baseline
    FROM days d JOIN dated r ON r.date BETWEEN d.date - 7 AND d.date - 1
    GROUP BY ALL
), parts AS (
    SELECT date, title, count(*) AS n_comments, baseline, mean - baseline AS shift,
           sum(net - baseline) / day_rows AS contribution
    FROM dated JOIN compared USING (date)
    GROUP BY date, title, baseline, mean, day_rows
)
SELECT *, rank() OVER (PARTITION BY date ORDER BY round(abs(contribution), 9) DESC)::INT AS rank
FROM parts
