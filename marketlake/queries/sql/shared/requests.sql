-- Each request once.
SELECT DISTINCT * FROM bar_requests
