WITH years AS (SELECT postcode_district, ${parts/two_years} FROM crimes GROUP BY ALL)
${parts/trend}
