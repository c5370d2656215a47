-- By brute force: every sample of `known` is paired with each whole second that can see it.
gauges AS (
    SELECT metric_name, series, contenedor, selected, tick, max(t) AS t, arg_max(v, t) AS v
    FROM (SELECT *, unnest(range((t + 999999) // 1000000, (t + 300999999) // 1000000)) AS tick
          FROM known WHERE kind = 'gauge')
    GROUP BY ALL
),
in_range AS (
    SELECT *, lag(v) OVER (PARTITION BY metric_name, series, tick ORDER BY t) AS before
    FROM (SELECT *, unnest(range((t + 999999) // 1000000, (t + 60999999) // 1000000)) AS tick
          FROM known WHERE kind = 'counter')
),
increases AS (
    SELECT metric_name, series, contenedor, selected, tick, count(*) - 1 AS steps,
           sum(CASE WHEN v < before THEN v ELSE v - before END) AS inc, arg_min(v, t) AS opening,
           max(t) - min(t) AS span, min(t) - (tick - 60) * 1000000 AS to_start,
           tick * 1000000 - max(t) AS to_end
    FROM in_range GROUP BY metric_name, series, contenedor, selected, tick HAVING count(*) >= 2
),
rates AS (
    SELECT metric_name, series, contenedor, selected, tick,
           if(10 * to_start * steps >= 11 * span, span / steps / 2, to_start) AS head,
           if(10 * to_end * steps >= 11 * span, span / steps / 2, to_end) AS tail,
           if(inc > 0 AND opening >= 0, least(head, span * opening / inc), head) AS capped_head,
           inc * (span + capped_head + tail) / span / 60 AS v
    FROM increases
)
