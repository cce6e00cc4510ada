-- Columns ranked by the strength of their correlation with TARGET.
SELECT feature_2 AS feature, corr,
       CAST(row_number() OVER (ORDER BY abs(corr) DESC, feature_2) AS INTEGER) AS rank
FROM {{loan_pairwise_corr}} p
WHERE feature_1 = 'TARGET' AND feature_2 <> 'TARGET' AND corr IS NOT NULL
