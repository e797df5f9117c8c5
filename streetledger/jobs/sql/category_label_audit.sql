SELECT category, category_name, count(*) AS row_count,
       trim(regexp_replace(lower(category_name), '[^a-z0-9]+', '-', 'g'), '-') AS slug_of_name,
       coalesce(array_to_string(
           [upper(w[1]) || w[2:] FOR w IN string_split(category, '-') IF w <> ''], ' '), '')
           AS name_of_slug,
       category IN ('anti-social-behaviour', 'burglary', 'violent-crime', 'robbery',
                    'vehicle-crime', 'drugs', 'criminal-damage-arson', 'shoplifting',
                    'theft-from-the-person', 'other-theft', 'public-order', 'weapons',
                    'bicycle-theft', 'other-crime') AS scored
FROM crimes
GROUP BY category, category_name
