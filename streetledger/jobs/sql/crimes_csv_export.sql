SELECT 'crimes_ALL_BT_' || strftime(crime_date, '%Y-%m') || '.csv' AS file_name,
       * REPLACE (nullif(persistent_id, '') AS persistent_id,
                  nullif(street_name, '') AS street_name,
                  nullif(location_type, '') AS location_type,
                  nullif(outcome_category, '') AS outcome_category,
                  nullif(outcome_date, '') AS outcome_date,
                  nullif(source_endpoint, '') AS source_endpoint)
FROM crimes
