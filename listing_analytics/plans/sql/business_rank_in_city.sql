-- needs: business
WITH r AS (
  SELECT lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS city_key, business_id, name, stars, review_count
  FROM business WHERE city IS NOT NULL)
SELECT city_key, rank::INTEGER AS rank, business_id, name, stars, review_count FROM (
  SELECT *, row_number() OVER (PARTITION BY city_key ORDER BY stars DESC, review_count DESC, business_id) AS rank
  FROM r) WHERE rank <= 3
