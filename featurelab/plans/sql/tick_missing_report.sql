-- Missing values per raw feed column: NULL, or NaN for doubles.
WITH c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE tick_id IS NULL) AS tick_id,
    count(*) FILTER (WHERE revision IS NULL) AS revision,
    count(*) FILTER (WHERE symbol IS NULL) AS symbol,
    count(*) FILTER (WHERE ts IS NULL) AS ts,
    count(*) FILTER (WHERE received_at IS NULL) AS received_at,
    count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS price,
    count(*) FILTER (WHERE bid_volume IS NULL OR isnan(bid_volume)) AS bid_volume,
    count(*) FILTER (WHERE ask_volume IS NULL OR isnan(ask_volume)) AS ask_volume,
    count(*) FILTER (WHERE tickcount IS NULL) AS tickcount,
    count(*) FILTER (WHERE depth_bid IS NULL OR isnan(depth_bid)) AS depth_bid,
    count(*) FILTER (WHERE skewness_bid IS NULL OR isnan(skewness_bid)) AS skewness_bid,
    count(*) FILTER (WHERE kurtosis_bid IS NULL OR isnan(kurtosis_bid)) AS kurtosis_bid,
    count(*) FILTER (WHERE depth_ask IS NULL OR isnan(depth_ask)) AS depth_ask,
    count(*) FILTER (WHERE skewness_ask IS NULL OR isnan(skewness_ask)) AS skewness_ask,
    count(*) FILTER (WHERE kurtosis_ask IS NULL OR isnan(kurtosis_ask)) AS kurtosis_ask,
    count(*) FILTER (WHERE obv IS NULL OR isnan(obv)) AS obv,
    count(*) FILTER (WHERE cv_bid IS NULL OR isnan(cv_bid)) AS cv_bid,
    count(*) FILTER (WHERE cv_ask IS NULL OR isnan(cv_ask)) AS cv_ask
  FROM ticks
),
u AS (UNPIVOT (SELECT * EXCLUDE (n) FROM c) ON COLUMNS(*) INTO NAME feature VALUE n_missing)
SELECT feature, n_missing::BIGINT AS n_missing,
       CASE WHEN n > 0 THEN (100 * n_missing // n)::BIGINT END AS pct_missing,
       CAST(row_number() OVER (ORDER BY CASE WHEN n > 0 THEN 100 * n_missing // n END DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM u, c
