-- needs: business, cats
WITH c AS (SELECT DISTINCT business_id, unnest(cat) AS category FROM cats)
SELECT category, count(*) AS businesses, avg(b.stars) AS avg_stars, sum(b.review_count)::BIGINT AS reviews
FROM c JOIN business b USING (business_id) WHERE category IS NOT NULL GROUP BY category
