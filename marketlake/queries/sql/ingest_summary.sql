WITH decided AS (
    SELECT market, count(response_id) OVER (PARTITION BY request_id) AS calls, http_status,
           len(elements) AS bars
    FROM @requests LEFT JOIN @responses USING (request_id)
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY http_status IS DISTINCT FROM 200, response_id DESC
    ) = 1
)
SELECT coalesce(market, 'default') AS market,
       CASE WHEN d.calls = 0 THEN 'waiting' WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN d.bars IS NULL THEN 'bad_body' WHEN d.bars = 0 THEN 'empty' ELSE 'succeeded' END
       AS outcome,
       count(*) AS requests, sum(calls)::BIGINT AS calls, coalesce(sum(bars), 0)::BIGINT AS bars
FROM decided d
GROUP BY ALL
