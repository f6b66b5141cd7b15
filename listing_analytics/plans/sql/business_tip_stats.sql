-- needs: valid_dates
SELECT business_id, count(*) AS tips, sum(likes)::BIGINT AS likes, count(DISTINCT user_id) AS tippers,
       min(day) AS first_date, max(day) AS last_date
FROM dated WHERE business_id IS NOT NULL GROUP BY business_id
