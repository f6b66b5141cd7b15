-- needs: business
SELECT floor(latitude * 10)::INTEGER AS lat_cell, floor(longitude * 10)::INTEGER AS lon_cell,
       count(*) AS businesses, avg(stars) AS avg_stars
FROM business WHERE NOT (latitude = 0 AND longitude = 0) GROUP BY 1, 2
