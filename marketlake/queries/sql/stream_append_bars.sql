SELECT request_id, bar.*
FROM bar_requests JOIN @answers USING (request_id) JOIN @fetched_bars USING (response_id)
