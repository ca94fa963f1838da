-- stream_fetch_outcomes_hourly
SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start, count(*) AS responses,
  count(*) FILTER (WHERE usable) AS usable, count(*) FILTER (WHERE NOT usable) AS failed, count(*) FILTER (WHERE http_status = 429) AS rate_limited
FROM parsed_stats GROUP BY window_start
