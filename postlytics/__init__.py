"""Postlytics: Spark-native analytics over a raw social-media post feed.

The library turns delivered feed lines into a typed posts table, filters
them by tracked terms, language and region, and counts words, hashtags,
originals versus reposts and locations in tumbling windows.  The same
DataFrame operators run on batch tables and on Structured Streaming
sources.  Results go to Parquet tables, plain-text exports and
index-ready JSON documents, and feed rankings, heat maps, sentiment and
repost-graph analyses.
"""

__version__ = "0.1.0"
