"""rfmforge: customer segmentation on Spark.

Sales lines with arbitrary headers are mapped, cleaned and rolled up into
per-customer recency, frequency and monetary value (RFM); customers are
standardized, clustered and named; reports, cohorts and campaign rules are
derived from the stored snapshots.  Every operator is a lazy
``DataFrame -> DataFrame`` function that works for all datasets at once.
"""

__version__ = "0.1.0"
