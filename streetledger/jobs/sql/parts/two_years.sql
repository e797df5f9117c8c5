count(*) FILTER (crime_date >= DATE '2023-06-15') AS crimes_current,
count(*) FILTER (crime_date >= DATE '2022-06-15' AND crime_date < DATE '2023-06-15') AS crimes_prior
