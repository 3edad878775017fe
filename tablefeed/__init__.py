"""tablefeed: turn tables into searchable documents and change feeds on Spark.

Everything is DataFrame in, DataFrame out. Column-level building blocks live
in ``tablefeed.functions``; DataFrame operators in ``tablefeed.operators``;
readers in ``tablefeed.sources``; end-to-end jobs over a folder of tables in
``tablefeed.plans``; Structured Streaming jobs in ``tablefeed.streaming``.
"""

__version__ = "0.1.0"
