-- needs: valid_dates, business, cats
WITH a AS (
  SELECT business_id, count(*) AS tips, sum(likes) AS likes, count(DISTINCT user_id) AS tippers,
         max(day) AS last_tip_date
  FROM dated WHERE business_id IS NOT NULL GROUP BY business_id),
k AS (SELECT business_id, len(list_distinct(list_filter(cat, lambda x: x IS NOT NULL))) AS categories FROM cats)
SELECT b.business_id, b.name, b.city, b.stars, k.categories::BIGINT AS categories,
       coalesce(a.tips, 0)::BIGINT AS tips, coalesce(a.likes, 0)::BIGINT AS likes,
       coalesce(a.tippers, 0)::BIGINT AS tippers, a.last_tip_date
FROM business b JOIN k USING (business_id) LEFT JOIN a USING (business_id)
