-- uses: fit_vocabulary, cleaned_bodies
SELECT id, coalesce(listed, '') AS features, coalesce(n, 0)::INT AS n_features
FROM forum_comments LEFT JOIN (
    SELECT body, string_agg(term, ' ' ORDER BY term) AS listed, count(*) AS n
    FROM (SELECT body, unnest(terms) AS term FROM cleaned_bodies) JOIN fit_vocabulary USING (term)
    GROUP BY body
) USING (body)
