-- The kept tick feed columns under the labelling job's names.
SELECT tick_id, revision, symbol, ts AS DateTimeStamp, received_at, price AS Price, bid_volume AS Bid_Volume,
       ask_volume AS Ask_Volume, depth_bid AS Depth_Bid, skewness_bid AS Skewness_Bid, kurtosis_bid AS Kurtosis_Bid,
       depth_ask AS Depth_Ask, skewness_ask AS Skewness_Ask, kurtosis_ask AS Kurtosis_Ask
FROM ticks
