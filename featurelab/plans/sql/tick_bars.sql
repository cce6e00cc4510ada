-- One-minute price bars of the clean ticks.
SELECT symbol, date_trunc('minute', DateTimeStamp) AS bar_start,
       arg_min(Price, (DateTimeStamp, tick_id)) AS open, max(Price) AS high, min(Price) AS low,
       arg_max(Price, (DateTimeStamp, tick_id)) AS close, count(*) AS n_ticks
FROM {{clean_ticks}} c GROUP BY 1, 2
