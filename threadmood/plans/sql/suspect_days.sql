-- uses: utc_dates
WITH days AS (
    SELECT date, count(*) AS n_comments,
           count(*) FILTER (created_utc > retrieved_on) AS n_impossible
    FROM forum_comments JOIN utc_dates ON time = created_utc GROUP BY date
), span AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM days WHERE n_impossible <= n_comments / 2
)
SELECT date, 'bad_clock' AS status, n_comments, n_impossible
FROM days WHERE n_impossible > n_comments / 2
UNION ALL
SELECT date, 'missing', 0, 0 FROM span ANTI JOIN days USING (date)
