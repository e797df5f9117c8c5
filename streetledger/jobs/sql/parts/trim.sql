lambda t: regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
