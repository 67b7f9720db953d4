"""ludex: a Spark-native ingest and reporting engine for a game catalog.

Snapshots of a JSON game feed are parsed, cleaned, checked against the
target table's limits and upserted by game id into a catalog table; row-count
gates, derived report tables and summary reports follow.  Every step is a
DataFrame transformation, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
