WITH years AS (SELECT postcode, ${parts/two_years} FROM (${parts/nearby_crimes}) GROUP BY ALL)
${parts/trend}
