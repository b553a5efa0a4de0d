"""Vessel-track analytics on Spark.

tidewatch cleans AIS position reports, splits tracks into trips, computes
movement features, trains and applies fishing-activity models, matches
positions to protected marine zones and reports violations and risk for a
whole fleet at once. Every operator is a DataFrame-to-DataFrame function;
the jobs in ``tidewatch.plans`` read a folder of Parquet tables and chain
operators into one lazy plan.
"""

__version__ = "0.1.0"
