-- needs: valid_dates
SELECT date_trunc('month', day)::DATE AS month, count(*) AS tips, sum(likes)::BIGINT AS likes
FROM dated GROUP BY 1
