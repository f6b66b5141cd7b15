-- needs: tips
SELECT user_id, business_id, count(*) AS tips, count(DISTINCT date) AS distinct_dates
FROM tips WHERE business_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
