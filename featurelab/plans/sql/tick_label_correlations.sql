-- Pearson correlation of every order-book feature with every Q-value label.
WITH l AS (SELECT * FROM {{tick_labels}} x),
f AS (
  SELECT tick_id, feature, CASE WHEN isnan(x) THEN NULL ELSE x END AS x FROM l
  UNPIVOT INCLUDE NULLS (x FOR feature IN (Price, Bid_Volume, Ask_Volume, Depth_Bid, Skewness_Bid, Kurtosis_Bid,
                                           Depth_Ask, Skewness_Ask, Kurtosis_Ask, TotalMarketDepth, BidAskRatio, AskBidRatio))
),
q AS (
  SELECT tick_id, label, y FROM l UNPIVOT INCLUDE NULLS (y FOR label IN (q0, q1, q2, q3, q4, q5, q6))
)
SELECT f.feature, q.label,
       CASE WHEN count(*) FILTER (WHERE f.x IS NOT NULL AND q.y IS NOT NULL) >= 2
             AND var_pop(f.x) FILTER (WHERE q.y IS NOT NULL) > 0 AND var_pop(q.y) FILTER (WHERE f.x IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(f.x, q.y))) END AS corr
FROM f JOIN q USING (tick_id)
GROUP BY f.feature, q.label
