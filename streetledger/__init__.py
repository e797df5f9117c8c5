"""Street-level crime loads, postcode searches and district reports on Apache Spark."""

__version__ = "0.1.0"
