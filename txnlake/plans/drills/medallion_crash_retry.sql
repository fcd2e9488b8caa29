-- uses: layer_rows
SELECT layer, layer_date, count(*) AS row_count, sum(revenue) AS revenue
FROM layer_rows
GROUP BY ALL
