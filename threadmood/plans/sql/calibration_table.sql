-- uses: labeled_margins
SELECT target, least(floor(chance * 10), 9)::INT AS band, count(*) AS n_rows,
       avg(chance) AS predicted, avg(label) AS observed
FROM labeled_margins WHERE label IS NOT NULL GROUP BY ALL
