-- uses: exclude_dates
SELECT min(date) AS first_date, max(date) AS last_date FROM exclude_dates
