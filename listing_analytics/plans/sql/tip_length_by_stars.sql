-- needs: tips, business
SELECT b.stars, count(*) AS tips, avg(length(t.text)) AS avg_length, max(length(t.text))::INTEGER AS max_length
FROM tips t JOIN business b USING (business_id) WHERE t.text IS NOT NULL GROUP BY 1
