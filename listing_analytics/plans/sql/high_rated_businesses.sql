-- needs: business
SELECT business_id, name, review_count, stars FROM business WHERE stars > 4.0
