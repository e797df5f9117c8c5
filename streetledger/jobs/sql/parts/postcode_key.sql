upper(regexp_replace(postcode, '[\x00-\x20]', '', 'g'))
