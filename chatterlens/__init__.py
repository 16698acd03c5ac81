"""chatterlens: Spark-native analytics for social posts, web logs and feature feeds.

Every job is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code plans through Catalyst for batch tables and, where
the operator is stateless, for Structured Streaming inputs too.

Sub-packages:

* ``sources``   - readers for posts, log lines, word lists, feature feeds
* ``functions`` - reusable column expressions (tokens, sentences, log fields)
* ``operators`` - composable DataFrame operators (sentiment, trends, sessions, learners)
* ``plans``     - named end-to-end jobs of ``(spark, base_dir)`` over the raw tables
* ``streaming`` - stream runners and sinks (archives, capped capture, document export)
"""

__version__ = "0.1.0"
