-- The elements of a successful reply that is a JSON array of objects, else null.
list_filter(
    [CASE WHEN http_status = 200 AND json_valid(body) THEN
         CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END],
    lambda items: len(list_filter(items, lambda e: json_type(e) = 'OBJECT')) = len(items)
)[1]
