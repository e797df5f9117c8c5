coalesce(regexp_matches(persistent_id, '[^\x00-\x20]'), false)
