WITH years AS (
    SELECT postcode_district, ${parts/two_years}
    FROM (${api_incident_upsert})
    WHERE ${parts/identified}
    GROUP BY ALL
)
${parts/trend}
