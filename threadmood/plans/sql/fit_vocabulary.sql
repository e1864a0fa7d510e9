-- uses: labeled_comments, cleaned_bodies
SELECT term, count(*) AS n_rows
FROM (SELECT unnest(terms) AS term FROM labeled_comments JOIN cleaned_bodies USING (body))
GROUP BY term HAVING count(*) >= 5 ORDER BY n_rows DESC, term LIMIT 262144
