-- needs: tips, business
SELECT business_id, name, review_count FROM business
WHERE business_id NOT IN (SELECT business_id FROM tips WHERE business_id IS NOT NULL)
