-- uses: layer_rows
WITH arrivals AS (SELECT layer, CASE WHEN early THEN 1 ELSE 2 END AS run FROM layer_rows),
wanted AS (
    SELECT unnest([1, 2, 3]) AS run, layer
    FROM (SELECT unnest(['bronze', 'quarantine', 'silver', 'gold']) AS layer)
)
SELECT w.run, w.layer, count(a.run) FILTER (a.run = w.run) AS rows_added,
       count(a.run) AS rows_total
FROM wanted w LEFT JOIN arrivals a ON a.layer = w.layer AND a.run <= w.run
GROUP BY w.run, w.layer
