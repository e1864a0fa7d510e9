-- uses: labeled_margins
SELECT target, margin, row_number() OVER so_far - 1 AS point,
       sum(count(*) FILTER (label = 1)) OVER so_far::BIGINT AS tp,
       sum(count(*) FILTER (label = 0)) OVER so_far::BIGINT AS fp
FROM labeled_margins GROUP BY target, margin
WINDOW so_far AS (PARTITION BY target ORDER BY margin DESC NULLS FIRST)
