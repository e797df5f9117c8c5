SELECT request_id, upper(list_transform([postcode], ${parts/trim})[1]) AS postcode,
       found, latitude, longitude
FROM (${parts/searches})
