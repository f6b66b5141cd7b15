-- needs: tips, business
SELECT src_file, src_line, user_id, business_id FROM tips
WHERE business_id IS NULL OR business_id NOT IN (SELECT business_id FROM business)
