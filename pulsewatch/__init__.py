"""pulsewatch: health monitoring of operational systems on Apache Spark.

Tables of observations (service metric samples, emergency-department visits) become
ratio and rolling-window signals, threshold anomalies, per-row and overall health states,
and dashboard-ready tables, all as DataFrame operators that run distributed.
"""

__version__ = "0.1.0"
