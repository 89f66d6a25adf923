"""Spark jobs for geolocating and publishing field trials.

The library flattens a crop breeder's trial tables, assigns each trial one repaired coordinate
pair, upserts the result into a history table and a table shared with other feeds, and audits,
maps and models the published data.
"""

__version__ = "0.1.0"
