-- Ticks whose highest revision has a NULL or non-positive price.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY revision DESC) AS rk FROM ticks
  ) WHERE rk = 1
)
SELECT tick_id, revision, upper(trim(symbol)) AS symbol, ts,
       CASE WHEN price IS NULL THEN 'null_price' ELSE 'nonpositive_price' END AS reason
FROM latest
WHERE price IS NULL OR price <= 0
