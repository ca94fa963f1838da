-- metric_fetch_failures
SELECT reason, count(*) AS responses, count(DISTINCT video_id) AS videos FROM parsed_stats WHERE NOT usable GROUP BY reason
