WITH districts AS (
    SELECT postcode_district, count(*) AS total_crimes_12m, histogram(category) AS n
    FROM crimes
    WHERE crime_date >= DATE '2023-06-15'
    GROUP BY ALL
)
SELECT postcode_district, total_crimes_12m,
       coalesce(n['anti-social-behaviour'], 0)::BIGINT AS anti_social_behaviour,
       coalesce(n['burglary'], 0)::BIGINT AS burglary,
       coalesce(n['violent-crime'], 0)::BIGINT AS violent_crime,
       coalesce(n['robbery'], 0)::BIGINT AS robbery,
       coalesce(n['vehicle-crime'], 0)::BIGINT AS vehicle_crime,
       coalesce(n['drugs'], 0)::BIGINT AS drugs,
       coalesce(n['criminal-damage-arson'], 0)::BIGINT AS criminal_damage_arson,
       coalesce(n['shoplifting'], 0)::BIGINT AS shoplifting,
       coalesce(n['theft-from-the-person'], 0)::BIGINT AS theft_from_person,
       coalesce(n['other-theft'], 0)::BIGINT AS other_theft,
       coalesce(n['public-order'], 0)::BIGINT AS public_order,
       coalesce(n['weapons'], 0)::BIGINT AS weapons,
       coalesce(n['bicycle-theft'], 0)::BIGINT AS bicycle_theft,
       coalesce(n['other-crime'], 0)::BIGINT AS other_crime,
       round_even(total_crimes_12m * 10 / 12, 0) / 10 AS avg_crimes_per_month
FROM districts
