-- uses: rate_by_state
SELECT *, positive - negative AS difference FROM rate_by_state
