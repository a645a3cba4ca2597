"""lumenpost: Spark jobs for captured social-profile data.

Stored profile documents are fanned out into user, account, business and post
tables, landed as CSV, curated into date-partitioned Parquet (in batch or
incrementally), checked for quality and analysed for trends.
"""

__version__ = "0.1.0"
