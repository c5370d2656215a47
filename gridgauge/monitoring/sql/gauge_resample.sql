WITH {{usage}}
SELECT series, make_timestamp(tick * 1000000) AS instante, make_timestamp(t) AS sample_ts,
       v AS sample_value
FROM gauges
