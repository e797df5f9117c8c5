ORDER BY scraped_at DESC, persistent_id DESC NULLS LAST, api_id DESC NULLS LAST, category DESC,
         category_name DESC, crime_month DESC, crime_date DESC, postcode_district DESC,
         street_name DESC NULLS LAST, street_id DESC NULLS LAST, latitude DESC NULLS LAST,
         longitude DESC NULLS LAST, location_type DESC NULLS LAST, outcome_category DESC NULLS LAST,
         outcome_date DESC NULLS LAST, source_endpoint DESC NULLS LAST
