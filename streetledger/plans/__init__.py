"""Report queries and data loads, implemented as DataFrame transformations.

`as_of` is a report's reference date and defaults to the current UTC date. An N-month period
starts N months before it and has no upper bound. Duplicate rows are always counted.
"""
