-- uses: scored_pairs, body_ngrams
WITH flags AS (
    SELECT body, unnest(['positive', 'negative']) AS target, unnest([pos, neg]) AS flag
    FROM scored_pairs
), sides AS (
    SELECT target, sum(flag) AS all_flagged, sum(1 - flag) AS all_other FROM flags GROUP BY target
), counts AS (
    SELECT target, n, ngram, sum(flag)::BIGINT AS n_flagged, sum(1 - flag)::BIGINT AS n_other
    FROM flags JOIN body_ngrams USING (body) GROUP BY ALL
)
SELECT target, n,
       row_number() OVER (
           PARTITION BY target, n ORDER BY n_flagged * all_other - n_other * all_flagged DESC, ngram
       )::INT AS rank,
       ngram, n_flagged, n_other, n_flagged / all_flagged - n_other / all_other AS gap
FROM counts JOIN sides USING (target)
WHERE all_flagged > 0 AND all_other > 0 QUALIFY rank <= 25
