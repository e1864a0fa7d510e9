-- uses: six_reports
SELECT report, report_key, positive, negative FROM six_reports
