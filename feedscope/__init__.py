"""feedscope: product analytics for social-app event logs on Apache Spark.

The package turns two event logs -- feed actions (views and likes of posts) and
messenger actions (messages from sender to receiver) -- into daily rollups, KPI
reports, interquartile-range anomaly alerts, audience analyses and experiment
statistics.  Every job is a DataFrame transformation, so Spark plans, shuffles
and parallelises the work; nothing user-level is collected to the driver.

Subpackages
-----------
sources    declared schemas, validated readers, table and file sinks
functions  column expressions shared by all jobs (CTR, slots, hashing, p-values)
operators  reusable DataFrame operators (quartile scoring, two-sample tests,
           distributed ranks, histograms, cohorts)
plans      the user-level jobs, each a function of DataFrames plus a runner that
           reads the tables from a folder
streaming  Structured Streaming versions of the slot metrics and alerting
"""

__version__ = "0.1.0"
