"""General-purpose DataFrame operators that Spark lacks. None is specific to crime data."""
