WITH down AS (
    SELECT request_id, time_bucket(INTERVAL 10 MINUTE, fetched_at) AS bucket,
           coalesce(http_status >= 500, true) AS failed
    FROM bar_responses
    QUALIFY avg(failed::INTEGER) OVER (PARTITION BY bucket) > 0.5
)
SELECT min(bucket) AS started_at, max(bucket) + INTERVAL 10 MINUTE AS ended_at, count(*) AS calls,
       count(*) FILTER (failed) AS failed_calls,
       count(DISTINCT request_id) FILTER (failed) AS requests_hit
FROM (SELECT *, bucket - to_minutes(10 * dense_rank() OVER (ORDER BY bucket)) AS run FROM down)
GROUP BY run
