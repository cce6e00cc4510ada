-- Slot values after five backward Bellman sweeps from zero: the best total over at most five steps.
WITH clean AS (
  SELECT tick_id, upper(trim(symbol)) AS symbol, ts, price FROM (
    SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY revision DESC) AS rk FROM ticks
  ) WHERE rk = 1 AND price IS NOT NULL AND price > 0
),
moves AS (
  SELECT tick_id, symbol, ts,
         1000 * (CAST(round(lead(price) OVER (PARTITION BY symbol ORDER BY ts, tick_id) * 100) AS BIGINT)
                 - CAST(round(price * 100) AS BIGINT)) AS d
  FROM clean
),
l AS (
  SELECT tick_id, d AS d0, lead(d, 1) OVER w AS d1, lead(d, 2) OVER w AS d2, lead(d, 3) OVER w AS d3, lead(d, 4) OVER w AS d4
  FROM moves WHERE d IS NOT NULL
  WINDOW w AS (PARTITION BY symbol ORDER BY ts, tick_id)
),
v4 AS (
  SELECT *, coalesce(greatest(d4 - 2603, -d4 - 2603, 0), 0) AS f4,
            coalesce(greatest(0, -d4), 0) AS s4, coalesce(greatest(0, d4), 0) AS l4
  FROM l
),
v3 AS (
  SELECT *, coalesce(greatest(d3 - 2603 + l4, -d3 - 2603 + s4, f4), 0) AS f3,
            coalesce(greatest(f4, -d3 + s4), 0) AS s3, coalesce(greatest(f4, d3 + l4), 0) AS l3
  FROM v4
),
v2 AS (
  SELECT *, coalesce(greatest(d2 - 2603 + l3, -d2 - 2603 + s3, f3), 0) AS f2,
            coalesce(greatest(f3, -d2 + s3), 0) AS s2, coalesce(greatest(f3, d2 + l3), 0) AS l2
  FROM v3
),
v1 AS (
  SELECT *, coalesce(greatest(d1 - 2603 + l2, -d1 - 2603 + s2, f2), 0) AS f1,
            coalesce(greatest(f2, -d1 + s2), 0) AS s1, coalesce(greatest(f2, d1 + l2), 0) AS l1
  FROM v2
)
SELECT tick_id,
       (d0 - 2603 + l1) / 100.0 AS q0, (-d0 - 2603 + s1) / 100.0 AS q1, f1 / 100.0 AS q2, f1 / 100.0 AS q3,
       (-d0 + s1) / 100.0 AS q4, f1 / 100.0 AS q5, (d0 + l1) / 100.0 AS q6
FROM v1
