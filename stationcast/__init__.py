"""stationcast: hourly weather-station analytics and temperature modelling on Spark.

Subpackages:

- ``functions``: column expressions for decoding, parsing, rounding and hashing.
- ``sources``: readers for station export lines and export files.
- ``operators``: DataFrame-to-DataFrame building blocks (ingest, merge,
  sampling, metrics, forest, scoring, request handling).
- ``plans``: the named jobs, each a function of ``(spark, base_dir)``.
- ``streaming``: the same work run continuously over arriving logs.
"""

__version__ = "0.2.0"
