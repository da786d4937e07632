"""vidpulse: video-engagement analytics on Spark.

Raw statistics polls, engagement curves and visitor records are cleaned into
silver fact tables, rolled up into gold KPI tables and summarised in reports.
Every job is a function from DataFrames (or table paths) to DataFrames, so the
same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
