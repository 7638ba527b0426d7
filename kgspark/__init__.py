"""kgspark: turn open-data tables into a knowledge graph and analyse it with Spark.

Every operator is a plain function from DataFrames to DataFrames built from native Spark
expressions, so Catalyst plans and runs the work. See README.md for the module map.
"""

__all__ = ["config", "terms"]
