-- Next tick id and price within each symbol's (ts, tick_id) series.
WITH clean AS (
  SELECT tick_id, upper(trim(symbol)) AS symbol, ts, price FROM (
    SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY revision DESC) AS rk FROM ticks
  ) WHERE rk = 1 AND price IS NOT NULL AND price > 0
)
SELECT tick_id, symbol, ts AS DateTimeStamp, price AS Price,
       lead(tick_id) OVER w AS next_tick_id, lead(price) OVER w AS next_price
FROM clean
WINDOW w AS (PARTITION BY symbol ORDER BY ts, tick_id)
