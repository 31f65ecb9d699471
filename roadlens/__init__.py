"""roadlens: Spark jobs for linked road-incident records.

Load positional accident, vehicle and casualty files into typed tables, join and
split them, profile them, keep keyed counters, grow the tables from a mixed record
stream, and fit and tune regression models, all as DataFrame, SQL, Structured
Streaming and ``pyspark.ml`` jobs.
"""

__version__ = "0.1.0"
