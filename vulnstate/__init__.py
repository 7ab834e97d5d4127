"""Security-advisory state engine on Spark.

Reads vendor corpus dumps, analyst overrides and the NVD and OSV feeds, reconciles them
into one record per (package, CVE), decides each record's state by prioritized rules
with evidence and an explanation, and keeps a type 2 history with point-in-time
queries, per-CVE roll-ups, data-quality checks and run metrics.
"""

__version__ = "0.1.0"
