"""pricepulse: property-sale market analytics on Spark.

Raw sale records go in; cleaned tables, market marts, growth series, price
models, segmentations and forecasts come out, all as DataFrame functions that
Spark plans and distributes.

Layout:

- ``sources``: reading the sale tables, parsing CSV extracts, merging change
  files, catalog checks and CSV exports.
- ``functions``: column expressions shared by the operators (cleaning,
  quantiles, hashing, display formatting).
- ``operators``: DataFrame -> DataFrame building blocks (staging, marts,
  trends, views, profiling, models, segments, forecasts).
- ``plans``: jobs that read the stored tables under a data folder and run one
  analysis end to end, plus the full batch refresh.
- ``streaming``: Structured Streaming ingestion of extracts and change files.
"""

__version__ = "0.1.0"
