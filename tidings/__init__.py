"""Sentiment and topic analytics for streams and tables of short social posts, on Spark.

The package is organised by layer:

* ``tidings.sources``   – table and topic readers, declared schemas, sinks (CSV, bulk index files, topics).
* ``tidings.functions`` – ``Column -> Column`` building blocks (text cleaning, tags, labels, time parsing).
* ``tidings.operators`` – ``DataFrame -> DataFrame`` operators (ingest, word counts, scorers, TF-IDF, k-means...).
* ``tidings.streaming`` – Structured Streaming jobs built from the same operators.
* ``tidings.plans``     – named end-to-end jobs that read a folder of tables and return one DataFrame.
"""

__all__ = ["session"]
