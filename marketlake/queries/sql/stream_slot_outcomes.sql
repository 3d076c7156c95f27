SELECT time_bucket(INTERVAL 12 HOUR, fetched_at, TIMESTAMP '2000-01-01 04:00:00') AS slot_start,
       coalesce(market, 'default') AS market, count(*) AS calls,
       count(*) FILTER (http_status = 200) AS succeeded,
       count(*) FILTER (http_status IS NULL) AS no_reply,
       count(*) FILTER (http_status <> 200) AS failed,
       count(*) FILTER (attempt > 1) AS retries, max(elapsed_ms) AS max_elapsed_ms
FROM bar_responses LEFT JOIN @requests USING (request_id)
GROUP BY ALL
