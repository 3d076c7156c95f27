SELECT request_id, data_id, sent_at, sent_at + INTERVAL 10 MINUTE AS deadline
FROM @requests q
WHERE NOT EXISTS (
    FROM bar_responses r
    WHERE r.request_id = q.request_id AND http_status = 200
      AND fetched_at BETWEEN sent_at AND sent_at + INTERVAL 10 MINUTE
)
