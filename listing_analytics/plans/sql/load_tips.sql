-- needs: tips
SELECT * FROM tips
