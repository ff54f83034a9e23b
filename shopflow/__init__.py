"""shopflow: Spark-native analytics for e-commerce event logs.

Every public operator takes and returns DataFrames, so Catalyst plans the
whole job: cleaning and profiling raw events, rolling them up into time
series, building model features, scoring a stored kernel classifier, and
fitting per-series forecasting models in parallel.
"""

__version__ = "0.2.0"
