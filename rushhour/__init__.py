"""Road-traffic profiling on Spark.

Finds which road locations share the same daily congestion pattern: snapshot
CSV lines are typed and joined to a consolidated location catalog (bronze),
stamped with a UTC time (silver), averaged per location and local hour of day
(gold), and clustered with k-means into groups of alike locations, with
per-cluster curves and map-ready points as reports.

Every operator is a function from DataFrames (or Columns) to DataFrames; only
the sinks, the model fits and the job entry points in ``rushhour.plans`` and
``rushhour.streaming`` run Spark actions.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
