row_number() OVER (PARTITION BY persistent_id ${parts/last_loaded_first}) = 1
