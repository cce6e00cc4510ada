-- Optimal undiscounted slot values to the end of each series, by a backward recursion in cents.
WITH RECURSIVE clean AS (
  SELECT tick_id, upper(trim(symbol)) AS symbol, ts, price FROM (
    SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY revision DESC) AS rk FROM ticks
  ) WHERE rk = 1 AND price IS NOT NULL AND price > 0
),
p AS (
  SELECT symbol, tick_id, CAST(round(price * 100) AS BIGINT) AS cents,
         row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, tick_id DESC) AS k
  FROM clean
),
v(symbol, k, cents, vf, vs, vl) AS (
  SELECT symbol, k, cents, 0::BIGINT, 0::BIGINT, 0::BIGINT FROM p WHERE k = 1
  UNION ALL
  SELECT p.symbol, p.k, p.cents,
         greatest(vf, vl + 1000 * (v.cents - p.cents) - 2603, vs - 1000 * (v.cents - p.cents) - 2603),
         greatest(vf, vs - 1000 * (v.cents - p.cents)),
         greatest(vf, vl + 1000 * (v.cents - p.cents))
  FROM v JOIN p ON p.symbol = v.symbol AND p.k = v.k + 1
)
SELECT tick_id, symbol,
       (d - 2603 + vl) / 100.0 AS q0, (-d - 2603 + vs) / 100.0 AS q1, vf / 100.0 AS q2, vf / 100.0 AS q3,
       (-d + vs) / 100.0 AS q4, vf / 100.0 AS q5, (d + vl) / 100.0 AS q6
FROM (SELECT p.tick_id, p.symbol, 1000 * (v.cents - p.cents) AS d, vf, vs, vl
      FROM v JOIN p ON p.symbol = v.symbol AND p.k = v.k + 1)
