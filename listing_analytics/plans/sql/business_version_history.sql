WITH v AS (SELECT DISTINCT ON (src_file, src_line) * FROM business_feed
           WHERE business_id IS NOT NULL AND business_id <> '')
SELECT business_id,
       (row_number() OVER w)::INTEGER AS version, name, stars, review_count, src_file, src_line,
       lead(src_file) OVER w AS next_src_file, lead(src_line) OVER w AS next_src_line,
       lead(src_line) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY business_id ORDER BY src_file, src_line)
