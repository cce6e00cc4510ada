-- Q-values of the next labelled row of the same series, per labelled tick.
WITH q AS (SELECT * FROM {{tick_q_values}} x),
c AS (
  SELECT tick_id, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY revision DESC) AS rk FROM ticks
  ) WHERE rk = 1
)
SELECT tick_id,
       lead(q0) OVER w AS next_q0, lead(q1) OVER w AS next_q1, lead(q2) OVER w AS next_q2, lead(q3) OVER w AS next_q3,
       lead(q4) OVER w AS next_q4, lead(q5) OVER w AS next_q5, lead(q6) OVER w AS next_q6
FROM q JOIN c USING (tick_id)
WINDOW w AS (PARTITION BY symbol ORDER BY ts, tick_id)
