-- needs: tips
WITH c AS (SELECT user_id, count(*) AS tips, count(DISTINCT business_id) AS businesses FROM tips GROUP BY 1)
SELECT rank::INTEGER AS rank, user_id, tips, businesses FROM (
  SELECT *, row_number() OVER (ORDER BY tips DESC, user_id) AS rank FROM c) WHERE rank <= 20
