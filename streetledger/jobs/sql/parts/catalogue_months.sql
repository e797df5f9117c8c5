SELECT *, list_distinct(list_transform(${parts/objects}, lambda e: e ->> 'date')) AS months
FROM month_catalogues
