"""channelscope: video-channel performance analytics on Apache Spark.

The package turns landed video-platform API responses and CSV snapshots into
typed tables, derives engagement and publishing features, cleans and
deduplicates the rows, normalises them into a six-table star schema and
answers questions about channels, videos and upload times.

Every operator is a DataFrame -> DataFrame function built from native Spark
expressions, so Catalyst can prune columns, push filters into the scans and
keep the work inside whole-stage code generation.
"""

from channelscope.session import configure, work_dir

__all__ = ["configure", "work_dir"]
