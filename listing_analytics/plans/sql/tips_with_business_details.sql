-- needs: tips, business
SELECT t.src_file, t.src_line, t.user_id, t.business_id, t.likes, t.date, b.name, b.city, b.stars
FROM tips t LEFT JOIN business b USING (business_id)
