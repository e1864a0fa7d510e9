-- uses: utc_dates
SELECT id, created_utc, date FROM forum_comments LEFT JOIN utc_dates ON time = created_utc
