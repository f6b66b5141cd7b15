-- needs: tips
SELECT CASE
  WHEN date IS NULL THEN 'null'
  WHEN length(date) = 0 THEN 'empty'
  WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL THEN 'iso'
  WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'iso_with_time'
  WHEN regexp_full_match(date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND try_strptime(date, '%Y/%m/%d') IS NOT NULL THEN 'slashes'
  ELSE 'other' END AS form, count(*) AS tips
FROM tips GROUP BY 1
