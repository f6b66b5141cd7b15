-- needs: tips
SELECT business_id, likes FROM tips WHERE likes > 2
ORDER BY likes DESC, business_id ASC NULLS FIRST LIMIT 10
