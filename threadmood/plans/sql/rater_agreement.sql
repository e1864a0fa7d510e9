-- By the definition: every ordered pair of two labels of one comment weighs 1 / (its labels - 1).
-- uses: read_labels
WITH votes AS (
    SELECT input_id, vote, n, unnest(['positive', 'negative']) AS target,
           unnest([positive, negative]) AS label
    FROM (
        SELECT *, row_number() OVER () AS vote, count(*) OVER (PARTITION BY input_id) AS n
        FROM read_labels WHERE input_id IN (SELECT id FROM forum_comments)
    )
), pairs AS (
    SELECT target, input_id, a.vote, a.label, a.label <> b.label AS clash, 1 / (a.n - 1) AS weight
    FROM votes a JOIN votes b USING (target, input_id) WHERE a.vote <> b.vote
), sums AS (
    SELECT target, count(DISTINCT input_id) AS n_comments, count(DISTINCT vote) AS n,
           count(DISTINCT vote) FILTER (label = 1) AS ones, sum(weight * clash::INT) / n AS observed
    FROM pairs GROUP BY target
)
SELECT target, n_comments, n AS n_labels, 1 - observed AS agreement,
       1 - observed / nullif(2 * ones * (n - ones) / (n * (n - 1)), 0) AS alpha
FROM sums
