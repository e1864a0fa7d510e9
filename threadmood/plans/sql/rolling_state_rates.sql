-- uses: dated_state_rows
SELECT d.state, d.date, count(*) AS n_comments,
       100 * sum(pos) / count(*) AS positive, 100 * sum(neg) / count(*) AS negative
FROM (SELECT DISTINCT state, date FROM dated_state_rows) d
JOIN dated_state_rows r ON r.state = d.state AND r.date BETWEEN d.date - 6 AND d.date
GROUP BY ALL
