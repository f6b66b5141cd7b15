SELECT DISTINCT ON (src_file, src_line) src_file, src_line, business_id, text,
       CASE WHEN user_id IS NULL THEN 'null_user_id' ELSE 'empty_user_id' END AS reason
FROM tip_feed WHERE user_id IS NULL OR user_id = ''
