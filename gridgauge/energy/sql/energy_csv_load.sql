WITH {{delivered}}
SELECT * FROM delivered WHERE accepted
UNION ALL BY NAME
SELECT file_name, line_no, accepted FROM delivered WHERE NOT accepted
