-- uses: rate_by_state
SELECT v.*, r.state, r.positive, r.negative, r.positive - r.negative AS difference
FROM state_shapes v LEFT JOIN rate_by_state r ON lower(r.state) = v.region
