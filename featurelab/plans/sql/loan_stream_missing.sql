-- The missing-value report kept by the stream: feature, count and percentage.
SELECT feature, n_missing, pct_missing FROM {{loan_missing_report}} r
