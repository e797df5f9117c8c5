"""Default search and load parameters, and constant labels for the source data."""

from datetime import date

SEARCH_RADIUS_M = 500
SEARCH_MONTHS = 12
TOP_HOTSPOTS = 20
BACKFILL_MONTHS = 24

# A point query to the JSON feed returns all incidents within one mile.
MILE_M = 1609.344

# Sentinel date for incidents whose month cannot be parsed.
UNKNOWN_DATE = date(1970, 1, 1)

# Filename suffix of bulk street files, and labels for their rows, audit entries and exports.
STREET_FILE_SUFFIX = "-northern-ireland-street.csv"
BULK_SOURCE_PREFIX = "bulk-csv-archive/"
BULK_DISTRICT = "NI"
BULK_LOCATION_TYPE = "Force"
BULK_SCOPE = "ALL_BT"

# Load statuses written to the audit log.
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Maps each district scorecard column to the category slug it counts.
SCORED_CATEGORIES = {
    "anti_social_behaviour": "anti-social-behaviour",
    "burglary": "burglary",
    "violent_crime": "violent-crime",
    "robbery": "robbery",
    "vehicle_crime": "vehicle-crime",
    "drugs": "drugs",
    "criminal_damage_arson": "criminal-damage-arson",
    "shoplifting": "shoplifting",
    "theft_from_person": "theft-from-the-person",
    "other_theft": "other-theft",
    "public_order": "public-order",
    "weapons": "weapons",
    "bicycle_theft": "bicycle-theft",
    "other_crime": "other-crime",
}
