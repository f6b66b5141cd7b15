-- needs: tips
SELECT business_id, text FROM tips WHERE contains(text, 'bad')
ORDER BY business_id ASC NULLS FIRST, text ASC LIMIT 10
