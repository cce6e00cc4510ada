-- Total depth and depth ratios of every clean tick.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY revision DESC) AS rk FROM ticks
  ) WHERE rk = 1 AND price IS NOT NULL AND price > 0
)
SELECT tick_id, depth_bid + depth_ask AS TotalMarketDepth,
       CASE WHEN depth_ask <> 0 THEN depth_bid / depth_ask END AS BidAskRatio,
       CASE WHEN depth_bid <> 0 THEN depth_ask / depth_bid END AS AskBidRatio
FROM latest
