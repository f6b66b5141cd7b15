-- needs: valid_dates
SELECT year(day)::INTEGER AS year, count(*) AS tips FROM dated GROUP BY 1
