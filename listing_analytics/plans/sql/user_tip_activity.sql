-- needs: valid_dates
SELECT user_id, count(*) AS tips, count(DISTINCT business_id) AS businesses, sum(likes)::BIGINT AS likes,
       min(day) AS first_date, max(day) AS last_date
FROM dated GROUP BY user_id
