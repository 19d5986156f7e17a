"""citypulse: city sensor-feed analytics on Spark.

Raw feed polls become typed sensor records and long-format readings; batch
jobs compute per-measure statistics, outlier-free quarter-hour means, daily
profiles and k-means day clusters; streaming jobs keep the ingest and the
running means live. Every step is a DataFrame transformation, so the same
code serves batch and Structured Streaming.
"""

__version__ = "0.1.0"
