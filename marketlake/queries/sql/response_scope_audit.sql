WITH audited AS (
    SELECT response_id, data_id, start_date, end_date, fetched_at
    FROM @responses JOIN @requests USING (request_id)
    WHERE elements IS NOT NULL
), carried AS (
    SELECT response_id, position, bar.* FROM @fetched_bars
), missing AS (
    SELECT response_id, count(*) AS days
    FROM (
        FROM audited JOIN trading_days
          ON trade_date >= coalesce(start_date, '-infinity')
         AND trade_date <= least(end_date, fetched_at::DATE - 1)
    )
    ANTI JOIN carried USING (response_id, trade_date)
    GROUP BY ALL
)
SELECT response_id, count(position)::INTEGER AS bars,
       (count(position) - count(*) FILTER (stock_id = data_id))::INTEGER AS wrong_symbol,
       (count(position) - count(trade_date))::INTEGER AS undated,
       (count(*) FILTER (trade_date < start_date OR trade_date > end_date))::INTEGER
       AS out_of_range,
       (count(trade_date) - count(DISTINCT trade_date))::INTEGER AS repeated,
       coalesce(max(missing.days), 0)::INTEGER AS missing_days
FROM audited LEFT JOIN carried USING (response_id) LEFT JOIN missing USING (response_id)
GROUP BY ALL
