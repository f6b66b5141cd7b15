-- needs: business
SELECT lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS city_key,
       upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state_key,
       count(*) AS businesses, avg(stars) AS avg_stars, sum(review_count)::BIGINT AS reviews
FROM business GROUP BY 1, 2
