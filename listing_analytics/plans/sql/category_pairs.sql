-- needs: cats
WITH c AS (SELECT DISTINCT business_id, unnest(cat) AS category FROM cats),
d AS (SELECT * FROM c WHERE category IS NOT NULL)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS businesses
FROM d a JOIN d b ON a.business_id = b.business_id AND a.category < b.category
GROUP BY 1, 2
