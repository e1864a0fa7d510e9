-- uses: scored_pairs
SELECT 'Positive' AS sentiment, 100 * avg(pos) FILTER (p.gilded <= 0) AS not_gilded,
       100 * avg(pos) FILTER (p.gilded > 0) AS gilded
FROM scored_pairs p
UNION ALL
SELECT 'Negative', 100 * avg(neg) FILTER (gilded <= 0), 100 * avg(neg) FILTER (gilded > 0)
FROM scored_pairs
