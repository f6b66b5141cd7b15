-- needs: cats
SELECT business_id, cat FROM cats
