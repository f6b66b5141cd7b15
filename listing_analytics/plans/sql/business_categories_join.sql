-- needs: business, cats
SELECT b.business_id, b.name, b.stars, c.cat FROM business b JOIN cats c USING (business_id)
