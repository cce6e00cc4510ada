-- Per symbol: labelled rows, first labelled tick and best value from flat there.
WITH q AS (SELECT * FROM {{tick_q_values}}),
clean AS (
  SELECT tick_id, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY revision DESC) AS rk FROM ticks
  ) WHERE rk = 1
),
ordered AS (
  SELECT q.*, row_number() OVER (PARTITION BY q.symbol ORDER BY c.ts, q.tick_id) AS r
  FROM q JOIN clean c USING (tick_id)
)
SELECT symbol, count(*)::BIGINT AS n_labelled,
       max(CASE WHEN r = 1 THEN tick_id END) AS first_tick_id,
       max(CASE WHEN r = 1 THEN greatest(q0, q1, q2) END) AS best_return
FROM ordered GROUP BY symbol
