WITH l AS (SELECT DISTINCT ON (src_file, src_line) * FROM business_feed),
e AS (SELECT count(*) AS edited_businesses FROM (
  SELECT business_id FROM l WHERE business_id <> '' GROUP BY business_id HAVING count(*) >= 2))
SELECT (SELECT count(*) FROM business_feed) AS records, count(*) AS lines,
       (SELECT count(*) FROM business_feed) - count(*) AS relanded_rows,
       count(*) FILTER (WHERE business_id IS NULL) AS null_ids,
       count(*) FILTER (WHERE business_id = '') AS empty_ids,
       count(*) FILTER (WHERE business_id <> '' AND business_id <> trim(business_id)) AS padded_ids,
       count(DISTINCT business_id) FILTER (WHERE business_id <> '') AS businesses,
       (SELECT edited_businesses FROM e) AS edited_businesses,
       count(*) FILTER (WHERE stars IS NULL) AS null_stars,
       count(*) FILTER (WHERE categories IS NULL) AS null_categories,
       count(*) FILTER (WHERE len(categories) = 0) AS empty_categories
FROM l
