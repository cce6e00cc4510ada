-- Clean tick table: highest revision per tick_id, valid price, renamed columns.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY revision DESC) AS rk FROM ticks
  ) WHERE rk = 1
)
SELECT tick_id, upper(trim(symbol)) AS symbol, ts AS DateTimeStamp, received_at,
       price AS Price, bid_volume AS Bid_Volume, ask_volume AS Ask_Volume,
       depth_bid AS Depth_Bid, skewness_bid AS Skewness_Bid, kurtosis_bid AS Kurtosis_Bid,
       depth_ask AS Depth_Ask, skewness_ask AS Skewness_Ask, kurtosis_ask AS Kurtosis_Ask
FROM latest
WHERE price IS NOT NULL AND price > 0
