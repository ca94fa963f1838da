-- invalid_video_links
SELECT line_no, video_url, reason FROM (
  SELECT line_no, video_url,
    CASE WHEN video_url IS NULL THEN 'missing'
         WHEN NOT contains(video_url, 'vidstream.example') AND NOT contains(video_url, 'vids.example') THEN 'unknown_host'
         WHEN (CASE WHEN contains(video_url, 'vidstream.example') THEN string_split(video_url, 'v=')[-1] ELSE string_split(video_url, '/')[-1] END) = '' THEN 'empty_id'
         WHEN contains(video_url, 'vidstream.example') AND NOT contains(video_url, 'v=') THEN 'no_v_param' END AS reason
  FROM mv_silver) WHERE reason IS NOT NULL
