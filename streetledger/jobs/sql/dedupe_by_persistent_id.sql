SELECT * FROM crimes QUALIFY ${parts/is_latest_version} OR NOT ${parts/identified}
