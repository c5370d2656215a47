WITH {{points}},
training AS (SELECT * FROM cpu),
{{lines}}
SELECT * REPLACE (round(intercept, 6) AS intercept, round(slope, 8) AS slope) FROM lines
