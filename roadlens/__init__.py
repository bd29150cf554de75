"""Road-crash analytics on Spark.

Plain functions from DataFrames to a lazy DataFrame.  The caller owns the
SparkSession: nothing here stops it or changes its settings, with the single
exception of a scratch folder that is set only where the session has none
(see :mod:`roadlens.session`).
"""

__version__ = "0.1.0"
