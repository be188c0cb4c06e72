WITH labelled AS (SELECT * FROM $points WHERE index IS NOT NULL)
SELECT a.index AS from_index, b.index AS to_index, count(*) AS pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY a.index) AS share
FROM labelled AS a
JOIN labelled AS b ON a.source = b.source AND b.start_ts = a.start_ts + INTERVAL 30 MINUTE
GROUP BY a.index, b.index
