-- needs: tips
SELECT business_id, count(DISTINCT user_id)::DOUBLE AS tippers_estimate, count(*) AS tips
FROM tips WHERE business_id IS NOT NULL GROUP BY 1
