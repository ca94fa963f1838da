"""idolake: a Spark-native lake for music-group analytics.

Raw listing tables (groups, idols, music videos) and stored responses of a
video statistics service move through bronze (raw), silver (cleaned and
deduplicated) and gold (star schema) layers.  Every step is a lazy DataFrame
plan, so the same code runs on a laptop and on a large cluster.

Sub-packages:

* ``functions`` -- column expressions (null tokens, name keys, link ids,
  response parsing, year parsing, decimal-comma formatting, type checks).
* ``operators`` -- DataFrame -> DataFrame building blocks (cleaning,
  profiling, dense numbering, metrics, the star schema, sketches, graphs).
* ``sources`` -- table readers, CSV dialects, columnar sinks, storage listings.
* ``plans`` -- the lake jobs and the reports, each a function of
  ``(spark, root)`` returning a DataFrame.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
