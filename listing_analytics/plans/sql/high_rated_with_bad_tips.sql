-- needs: tips, business
WITH c AS (SELECT business_id, count(*) FILTER (WHERE contains(text, 'bad')) AS bad_tips, count(*) AS tips
           FROM tips WHERE business_id IS NOT NULL GROUP BY 1)
SELECT b.business_id, b.name, b.stars, c.bad_tips, c.tips FROM business b JOIN c USING (business_id)
WHERE b.stars > 4.0 AND c.bad_tips >= 3
