"""tagwave: trending-hashtag analytics on Spark.

Batch jobs and Structured Streaming jobs share the same DataFrame
functions: filter posts by keyword, extract and normalise hashtags, count
them in sliding and tumbling windows, rank the top tags of each window,
publish snapshots and reports, and audit a pipeline for lost or duplicated
records.
"""

__version__ = "0.1.0"
