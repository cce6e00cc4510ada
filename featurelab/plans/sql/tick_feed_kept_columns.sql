-- The raw tick feed without tickcount, obv, cv_bid and cv_ask.
SELECT * EXCLUDE (tickcount, obv, cv_bid, cv_ask) FROM ticks
