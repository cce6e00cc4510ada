-- The labelled training table: clean tick columns, series position, depth features,
-- rewards, Q-values and greedy actions of every tick with a successor.
WITH c AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY DateTimeStamp, tick_id) - 1 AS BIGINT) AS z
  FROM {{clean_ticks}} t
)
SELECT c.tick_id, c.symbol, c.DateTimeStamp, c.Price, c.Bid_Volume, c.Ask_Volume, c.Depth_Bid, c.Skewness_Bid,
       c.Kurtosis_Bid, c.Depth_Ask, c.Skewness_Ask, c.Kurtosis_Ask, c.z,
       f.TotalMarketDepth, f.BidAskRatio, f.AskBidRatio,
       r.reward0, q.q0, r.reward1, q.q1, r.reward2, q.q2, r.reward3, q.q3,
       r.reward4, q.q4, r.reward5, q.q5, r.reward6, q.q6,
       g.action_flat, g.action_short, g.action_long
FROM c
JOIN {{tick_q_values}} q USING (tick_id)
JOIN {{tick_rewards}} r USING (tick_id)
JOIN {{tick_greedy_policy}} g USING (tick_id)
JOIN {{tick_depth_features}} f USING (tick_id)
