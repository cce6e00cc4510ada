-- Best legal action per position from the slot values (0 buy, 1 sell, 2 hold).
SELECT tick_id,
       CAST(CASE WHEN greatest(q0, q1, q2) < 0 THEN 2
                 WHEN q0 = greatest(q0, q1, q2) THEN 0
                 WHEN q1 = greatest(q0, q1, q2) THEN 1 ELSE 2 END AS INTEGER) AS action_flat,
       CAST(CASE WHEN q3 >= q4 THEN 0 ELSE 2 END AS INTEGER) AS action_short,
       CAST(CASE WHEN q5 >= q6 THEN 1 ELSE 2 END AS INTEGER) AS action_long
FROM {{tick_q_values}} q
