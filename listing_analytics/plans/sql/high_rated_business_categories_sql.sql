-- needs: business, cats
SELECT b.business_id, b.name, c.cat FROM business b JOIN cats c USING (business_id)
WHERE b.stars > 4.0 ORDER BY b.business_id LIMIT 10
