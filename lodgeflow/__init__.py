"""lodgeflow: a Spark-native data pipeline for student-housing operations.

Raw monthly CSV/Parquet deliveries of five feeds (students, dormitories,
rooms, staff and a mixed events feed) are loaded into nine validated
operational tables, refreshed into a star schema (versioned room dimension,
aggregate facts, a bridge table) and reported on (occupancy, payments,
repairs).  Every step is a DataFrame transformation that Spark plans and
distributes; nothing passes whole through the driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
