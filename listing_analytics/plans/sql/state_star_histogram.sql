-- needs: business
SELECT upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state_key, stars, count(*) AS businesses
FROM business GROUP BY 1, 2
