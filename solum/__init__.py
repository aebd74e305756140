"""solum: soil-survey quality checks, harmonization, loading and views on Spark.

Every operator takes and returns DataFrames, so a whole survey pipeline is one
lazy plan that Catalyst optimizes and Spark runs across the cluster.
"""

__version__ = "0.1.0"
