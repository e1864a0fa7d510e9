-- uses: legacy_pairs AS paired, stacked_reports
SELECT * FROM stacked_reports
