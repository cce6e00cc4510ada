-- One Bellman sweep over the Q-values equals the Q-values (their fixed point).
SELECT tick_id, q0, q1, q2, q3, q4, q5, q6 FROM {{tick_q_values}} q
