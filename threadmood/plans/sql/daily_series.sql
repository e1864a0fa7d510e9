-- uses: rate_by_day
WITH kept AS (SELECT * FROM rate_by_day WHERE date <> DATE '2018-12-31')
SELECT date, positive, negative
FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM kept)
LEFT JOIN kept USING (date)
