-- extract_video_ids
SELECT line_no, video_url, video_id FROM mv_ids
