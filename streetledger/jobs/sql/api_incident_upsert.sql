SELECT *
FROM (SELECT * FROM crimes UNION ALL (${api_response_load}))
QUALIFY ${parts/is_latest_version} OR NOT ${parts/identified}
