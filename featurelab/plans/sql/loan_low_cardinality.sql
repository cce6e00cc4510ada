-- Application columns with fewer than three distinct values.
SELECT feature, n_unique FROM {{loan_cardinality_report}} r WHERE n_unique < 3
