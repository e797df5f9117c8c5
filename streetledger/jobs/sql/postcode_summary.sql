SELECT 'QX1 1AA' AS postcode, s.* EXCLUDE (postcode)
FROM (${publish_area_summaries}) s JOIN (${parts/centres}) USING (postcode)
WHERE postcode_key = 'QX11AA'
