-- Greedy actions per symbol and position.
WITH g AS (
  SELECT q.symbol, a.action_flat, a.action_short, a.action_long
  FROM {{tick_q_values}} q JOIN {{tick_greedy_policy}} a USING (tick_id)
)
SELECT symbol, position, action, count(*)::BIGINT AS n FROM (
  SELECT symbol, 'flat' AS position, action_flat AS action FROM g
  UNION ALL SELECT symbol, 'short', action_short FROM g
  UNION ALL SELECT symbol, 'long', action_long FROM g
) GROUP BY symbol, position, action
