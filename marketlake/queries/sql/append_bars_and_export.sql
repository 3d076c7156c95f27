SELECT unnest(bar) FROM @answers JOIN @fetched_bars USING (response_id)
