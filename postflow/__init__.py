"""postflow: Spark-native analytics for short social posts, in tables or streams.

The package is a set of composable pieces:

* ``postflow.functions`` -- ``Column -> Column`` expressions (cleaning, tokens,
  hashtags, time parsing, geo distance, record formats).
* ``postflow.operators`` -- ``DataFrame -> DataFrame`` steps (current-row merge,
  lexicon sentiment, rule matching, features, sketches, graphs, models).
* ``postflow.sources`` / ``postflow.sinks`` -- decoding of raw listener lines and
  broker messages, and idempotent writers for files, topics and JDBC tables.
* ``postflow.streaming`` -- Structured Streaming jobs built from the same steps.
* ``postflow.plans`` -- ready-made jobs, each ``(spark, data_dir) -> DataFrame``.

Every step is built from Spark SQL expressions, so the same code serves batch
and streaming and stays inside the JVM.
"""

__version__ = "0.1.0"
