-- Price and depth statistics per symbol over the clean ticks (NaN excluded).
WITH clean AS (
  SELECT upper(trim(symbol)) AS symbol, price, depth_bid, depth_ask FROM (
    SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY revision DESC) AS rk FROM ticks
  ) WHERE rk = 1 AND price IS NOT NULL AND price > 0
),
long AS (
  SELECT symbol, 'Price' AS feature, price AS x FROM clean
  UNION ALL SELECT symbol, 'Depth_Bid', depth_bid FROM clean
  UNION ALL SELECT symbol, 'Depth_Ask', depth_ask FROM clean
)
SELECT symbol, feature, count(x)::BIGINT AS n, avg(x) AS mean, max(x) AS max, min(x) AS min, stddev_pop(x) AS stddev_pop
FROM (SELECT symbol, feature, CASE WHEN isnan(x) THEN NULL ELSE x END AS x FROM long)
GROUP BY symbol, feature
