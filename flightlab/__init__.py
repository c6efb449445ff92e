"""flightlab: airline on-time records on Spark.

Archives → typed records → cleaned flights → reports, profiles, models and
streams, all expressed with Spark SQL, MLlib and Structured Streaming.
See ``flightlab.plans`` for the jobs, one function of (spark, tables_dir)
each.
"""

__version__ = "0.1.0"
