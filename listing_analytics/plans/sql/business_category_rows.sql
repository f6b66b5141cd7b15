-- needs: cats
WITH c AS (SELECT business_id, unnest(cat) AS category, unnest(generate_series(1, len(cat))) AS pos FROM cats)
SELECT business_id, category, min(pos)::INTEGER AS position FROM c WHERE category IS NOT NULL
GROUP BY business_id, category
