"""relata: relational data work on Spark.

Load tables under a declared data model, check keys, references and rules,
answer queries with DataFrames and Spark SQL, and apply inserts, updates,
merges and cascading deletes as new table snapshots.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
