-- Missing values, cardinality and the encoding decision of every application column.
SELECT m.feature, m.n_missing, m.pct_missing, c.n_unique, c.n_unique < 3 AS encoded
FROM {{loan_missing_report}} m JOIN {{loan_cardinality_report}} c USING (feature)
