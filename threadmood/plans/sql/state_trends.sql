-- uses: dated_state_rows
SELECT state, n_comments, difference, rank() OVER (ORDER BY difference DESC)::INT AS rank,
       positive_slope, negative_slope
FROM (
    SELECT state, count(*) AS n_comments, 100 * sum(pos - neg) / count(*) AS difference,
           if(min(day) < max(day), regr_slope(100 * pos, day), NULL) AS positive_slope,
           if(min(day) < max(day), regr_slope(100 * neg, day), NULL) AS negative_slope
    FROM (SELECT *, date - DATE '1970-01-01' AS day FROM dated_state_rows) GROUP BY state
)
