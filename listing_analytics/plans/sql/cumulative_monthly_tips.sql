-- needs: valid_dates
WITH m AS (SELECT business_id, date_trunc('month', day)::DATE AS month, count(*) AS tips
           FROM dated WHERE business_id IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2)
SELECT business_id, month, tips,
       sum(tips) OVER (PARTITION BY business_id ORDER BY month ROWS UNBOUNDED PRECEDING)::BIGINT AS running_tips
FROM m
