-- Global 0-based position of every clean tick in (ts, tick_id) order.
WITH clean AS (
  SELECT tick_id, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY revision DESC) AS rk FROM ticks
  ) WHERE rk = 1 AND price IS NOT NULL AND price > 0
)
SELECT tick_id, CAST(row_number() OVER (ORDER BY ts, tick_id) - 1 AS BIGINT) AS z FROM clean
