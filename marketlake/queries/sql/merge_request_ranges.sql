WITH asked AS (
    SELECT request_id, dataset, data_id,
           unnest(generate_series(
               coalesce(start_date, DATE '2024-01-01'), coalesce(end_date, sent_at::DATE),
               INTERVAL 1 DAY
           ))::DATE AS day
    FROM @requests
    WHERE data_id IS NOT NULL
), runs AS (
    SELECT *, day - (dense_rank() OVER (PARTITION BY dataset, data_id ORDER BY day))::INTEGER AS run
    FROM asked
)
SELECT dataset, data_id, min(day) AS start_date, max(day) AS end_date,
       count(DISTINCT request_id) AS requests, count(*) - count(DISTINCT day) AS days_saved
FROM runs
GROUP BY dataset, data_id, run
