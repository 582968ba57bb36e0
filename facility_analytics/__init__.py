"""Hospital-quality analytics on Spark.

Raw public feeds (hospital general information and unplanned-visit measures) are cleaned into typed
tables, applied load by load as keyed upserts with an audit log, and served as lookups, rankings,
summaries, BI measures, exports and streaming jobs.  Every operator is a function from DataFrames to
DataFrames; the jobs in :mod:`facility_analytics.plans.jobs` bind them to a folder of Parquet tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
