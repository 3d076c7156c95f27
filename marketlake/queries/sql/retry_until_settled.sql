WITH RECURSIVE replies AS (
    SELECT * EXCLUDE (body) FROM bar_responses
    QUALIFY row_number() OVER (PARTITION BY request_id, attempt ORDER BY response_id) = 1
), progress AS (
    SELECT request_id, on_failure, 'open' AS state, 0 AS calls, NULL::BIGINT AS response_id,
           0::BIGINT AS elapsed_ms
    FROM @requests
    UNION ALL
    SELECT p.request_id, on_failure,
           CASE WHEN r.response_id IS NULL THEN 'waiting'
                WHEN http_status = 200 THEN 'done'
                WHEN on_failure = 'retry' AND attempt = 4 THEN 'dead'
                WHEN on_failure IN ('retry', 'requeue') THEN 'open'
                ELSE 'dropped' END,
           coalesce(attempt, calls), coalesce(r.response_id, p.response_id),
           p.elapsed_ms + coalesce(r.elapsed_ms, 0)
    FROM progress p LEFT JOIN replies r ON r.request_id = p.request_id AND attempt = calls + 1
    WHERE state = 'open'
)
SELECT * EXCLUDE (on_failure) FROM progress WHERE state <> 'open'
