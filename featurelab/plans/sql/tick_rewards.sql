-- One-step reward of the seven legal position-action pairs, in whole cents.
WITH clean AS (
  SELECT tick_id, upper(trim(symbol)) AS symbol, ts, price FROM (
    SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY revision DESC) AS rk FROM ticks
  ) WHERE rk = 1 AND price IS NOT NULL AND price > 0
),
moves AS (
  SELECT tick_id, symbol,
         1000 * (CAST(round(lead(price) OVER (PARTITION BY symbol ORDER BY ts, tick_id) * 100) AS BIGINT)
                 - CAST(round(price * 100) AS BIGINT)) AS d
  FROM clean
)
SELECT tick_id, symbol,
       (d - 2603) / 100.0 AS reward0, (-d - 2603) / 100.0 AS reward1, 0.0 AS reward2, 0.0 AS reward3,
       (-d) / 100.0 AS reward4, 0.0 AS reward5, d / 100.0 AS reward6
FROM moves WHERE d IS NOT NULL
