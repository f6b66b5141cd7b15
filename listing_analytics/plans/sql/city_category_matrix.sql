-- needs: business, cats
WITH c AS (SELECT DISTINCT business_id, unnest(cat) AS category FROM cats)
SELECT lower(regexp_replace(b.city, '^\s+|\s+$', '', 'g')) AS city_key, category, count(*) AS businesses
FROM c JOIN business b USING (business_id)
WHERE category IS NOT NULL AND b.city IS NOT NULL GROUP BY 1, 2
