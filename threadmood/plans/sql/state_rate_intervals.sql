-- uses: state_shares
SELECT state, target, n AS n_comments, 100 * share AS rate,
       100 * (center - reach) AS low, 100 * (center + reach) AS high
FROM (
    SELECT *, 1.959963984540054::DOUBLE AS z, (share + z * z / (2 * n)) / (1 + z * z / n) AS center,
           z * sqrt(share * (1 - share) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS reach
    FROM state_shares
)
