SELECT *, list_transform(fields[5:6], ${parts/decimal}) AS place,
       CASE WHEN len(fields) < 9 THEN 'too_few_fields'
            WHEN place[1] IS NULL OR place[2] IS NULL THEN 'bad_coordinates' END AS reject_reason
FROM (${parts/data_lines})
