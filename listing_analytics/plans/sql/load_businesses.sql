-- needs: business
SELECT * FROM business
