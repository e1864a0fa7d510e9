-- uses: rate_by_day
SELECT * FROM rate_by_day WHERE date <> DATE '2018-12-31'
