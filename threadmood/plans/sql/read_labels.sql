-- Each label with the decimal number it spells, if any, and its two targets.
SELECT input_id, sentiment,
       try_cast(regexp_extract(sentiment, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+))[\s\v]*$', 1) AS DOUBLE)
           AS number,
       coalesce(number = 1, false)::INT AS positive, coalesce(number = -1, false)::INT AS negative
FROM comment_labels
