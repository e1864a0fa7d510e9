-- How often each n-gram occurs in each distinct body.
-- uses: cleaned_bodies
SELECT body, n, ngram, count(*) AS times
FROM (
    SELECT body, 1 AS n, unnest(unigrams) AS ngram FROM cleaned_bodies
    UNION ALL SELECT body, 2, unnest(bigrams) FROM cleaned_bodies
    UNION ALL SELECT body, 3, unnest(trigrams) FROM cleaned_bodies
)
GROUP BY ALL
