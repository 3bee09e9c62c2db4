"""droidsift: a PySpark engine for analysing large collections of decoded Android packages.

The corpus is a Parquet table with one row per file per release. Operators take and
return DataFrames; the analyses report each release's permissions, embedded URLs and
third-party trackers, and search its text and code. Ingest turns decoded package trees
or raw archives into corpus rows, in batch or as a stream.
"""

__version__ = "0.1.0"
