-- The z-th tick of the busiest symbol next to the z-th tick of the second busiest.
WITH clean AS (
  SELECT tick_id, upper(trim(symbol)) AS symbol, ts, price FROM (
    SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY revision DESC) AS rk FROM ticks
  ) WHERE rk = 1 AND price IS NOT NULL AND price > 0
),
ranked AS (
  SELECT symbol, row_number() OVER (ORDER BY count(*) DESC, symbol) AS r FROM clean GROUP BY symbol
),
pick AS (
  SELECT (SELECT symbol FROM ranked WHERE r = 1) AS a,
         coalesce((SELECT symbol FROM ranked WHERE r = 2), (SELECT symbol FROM ranked WHERE r = 1)) AS b
),
idx AS (
  SELECT tick_id, symbol, price,
         row_number() OVER (PARTITION BY symbol ORDER BY ts, tick_id) - 1 AS z
  FROM clean
)
SELECT CAST(x.z AS BIGINT) AS z, x.tick_id AS tick_id_a, y.tick_id AS tick_id_b, x.price AS Price_a, y.price AS Price_b
FROM idx x JOIN idx y ON x.z = y.z, pick
WHERE x.symbol = pick.a AND y.symbol = pick.b
