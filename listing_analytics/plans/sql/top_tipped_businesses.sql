-- needs: tips, business
WITH c AS (SELECT business_id, count(*) AS tips FROM tips WHERE business_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY tips DESC, business_id) AS rank FROM c)
SELECT rank::INTEGER AS rank, r.business_id, r.tips, b.name FROM r LEFT JOIN business b USING (business_id)
WHERE rank <= 10
