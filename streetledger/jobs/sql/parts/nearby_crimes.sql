-- Every located postcode with each crime within 500 m.
SELECT postcode, crimes.*
FROM (${parts/mile_pairs}) JOIN crimes USING (latitude, longitude)
WHERE distance_m <= 500
