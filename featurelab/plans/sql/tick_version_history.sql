-- Every revision of a tick that was ever the highest one received, with its period.
WITH once AS (SELECT DISTINCT * FROM ticks),
current AS (
  SELECT * FROM once o WHERE NOT EXISTS (
    SELECT 1 FROM once h WHERE h.tick_id = o.tick_id AND h.revision > o.revision AND h.received_at <= o.received_at
  )
)
SELECT tick_id, revision, received_at AS known_from,
       lead(received_at) OVER (PARTITION BY tick_id ORDER BY received_at) AS known_until,
       price IS NOT NULL AND price > 0 AS valid, upper(trim(symbol)) AS symbol, ts AS DateTimeStamp, price AS Price,
       bid_volume AS Bid_Volume, ask_volume AS Ask_Volume, depth_bid AS Depth_Bid, skewness_bid AS Skewness_Bid,
       kurtosis_bid AS Kurtosis_Bid, depth_ask AS Depth_Ask, skewness_ask AS Skewness_Ask, kurtosis_ask AS Kurtosis_Ask
FROM current
