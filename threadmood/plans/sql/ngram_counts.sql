-- uses: body_ngrams
SELECT n, ngram, count(*) AS n_rows, sum(times)::BIGINT AS n_occurrences
FROM forum_comments JOIN body_ngrams USING (body)
GROUP BY n, ngram HAVING count(*) >= 5
