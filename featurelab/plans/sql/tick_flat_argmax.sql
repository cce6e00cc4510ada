-- Best value from flat and its first index per labelled tick.
SELECT tick_id, greatest(q0, q1, q2) AS max_value,
       CAST(CASE WHEN q0 = greatest(q0, q1, q2) THEN 0 WHEN q1 = greatest(q0, q1, q2) THEN 1 ELSE 2 END AS INTEGER) AS argmax
FROM {{tick_q_values}} q
