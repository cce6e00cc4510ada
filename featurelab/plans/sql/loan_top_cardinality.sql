-- The 20 application columns with the most distinct values.
SELECT * FROM {{loan_cardinality_report}} r WHERE rank <= 20
