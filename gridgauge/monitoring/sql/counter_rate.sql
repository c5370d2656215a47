WITH {{usage}}
SELECT series, make_timestamp(tick * 1000000) AS instante, v AS rate FROM rates
