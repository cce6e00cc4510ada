-- Clean ticks with every reward and Q-value column set to 0.0.
SELECT tick_id, 0.0::DOUBLE AS reward0, 0.0::DOUBLE AS q0, 0.0::DOUBLE AS reward1, 0.0::DOUBLE AS q1,
       0.0::DOUBLE AS reward2, 0.0::DOUBLE AS q2, 0.0::DOUBLE AS reward3, 0.0::DOUBLE AS q3,
       0.0::DOUBLE AS reward4, 0.0::DOUBLE AS q4, 0.0::DOUBLE AS reward5, 0.0::DOUBLE AS q5,
       0.0::DOUBLE AS reward6, 0.0::DOUBLE AS q6
FROM {{clean_ticks}} c
