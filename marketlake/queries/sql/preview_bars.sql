SELECT request_id, position, total_bars, unnest(bar)
FROM @answers JOIN @fetched_bars USING (response_id)
WHERE total_bars <= 60 OR position < 5 OR position >= total_bars - 5
