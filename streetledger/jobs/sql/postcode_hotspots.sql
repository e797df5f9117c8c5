SELECT (row_number() OVER (ORDER BY count(*) DESC, street_name, latitude, longitude))::INT
           AS hotspot_rank,
       street_name, latitude, longitude, count(*) AS total_crimes,
       list(category_name ORDER BY category_name) AS crime_types
FROM (${parts/recent_nearby_crimes})
WHERE street_name IS NOT NULL
  AND postcode = (SELECT postcode FROM (${parts/centres}) WHERE postcode_key = 'QX11AA')
GROUP BY street_name, latitude, longitude
QUALIFY hotspot_rank <= 20
