-- The 20 worst columns of the missing-value report.
SELECT * FROM {{loan_missing_report}} r WHERE rank <= 20
