-- needs: tips, business, cats
WITH k AS (
  SELECT 'tips_with_keyword' AS report, row_number() OVER (ORDER BY business_id ASC NULLS FIRST, text) AS rank,
         business_id, text FROM tips WHERE contains(text, 'bad')
  ORDER BY business_id ASC NULLS FIRST, text LIMIT 10),
l AS (
  SELECT 'liked_tips' AS report, row_number() OVER (ORDER BY likes DESC, business_id ASC NULLS FIRST) AS rank,
         business_id, likes FROM tips WHERE likes > 2
  ORDER BY likes DESC, business_id ASC NULLS FIRST LIMIT 10),
r AS (
  SELECT 'high_rated_businesses' AS report,
         row_number() OVER (ORDER BY stars DESC, review_count DESC, business_id) AS rank,
         business_id, name, review_count, stars FROM business WHERE stars > 4.0
  ORDER BY stars DESC, review_count DESC, business_id LIMIT 10),
c AS (
  SELECT 'high_rated_business_categories' AS report, row_number() OVER (ORDER BY b.business_id) AS rank,
         b.business_id, b.name, c.cat FROM business b JOIN cats c USING (business_id)
  WHERE b.stars > 4.0 ORDER BY b.business_id LIMIT 10)
SELECT report, rank::INTEGER AS rank, business_id, text, likes::BIGINT AS likes, name,
       review_count::BIGINT AS review_count, stars::DOUBLE AS stars, cat
FROM (SELECT * FROM k UNION ALL BY NAME SELECT * FROM l UNION ALL BY NAME SELECT * FROM r
      UNION ALL BY NAME SELECT * FROM c)
