-- Detail replies, errors and throttling per marketplace and minute.
SELECT marketplace, date_trunc('minute', captured_at) AS window_start,
    count(*) AS responses,
    count(*) FILTER (status BETWEEN 200 AND 299) AS ok,
    count(*) FILTER (status = 422) AS empty,
    responses - ok - empty AS errors,
    count(*) FILTER (status = 429) AS throttled,
    errors / responses AS error_share
FROM (SELECT DISTINCT * FROM detail_replies)
GROUP BY marketplace, window_start
