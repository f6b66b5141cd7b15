-- needs: latest
WITH c AS (
  SELECT DISTINCT business_id, unnest(categories) AS category FROM latest WHERE coalesce(stars, 0) > 3.0),
n AS (SELECT category, count(*) AS businesses FROM c WHERE category IS NOT NULL GROUP BY category)
SELECT (row_number() OVER (ORDER BY businesses DESC, category))::INTEGER AS rank, category, businesses
FROM n ORDER BY businesses DESC, category LIMIT 10
