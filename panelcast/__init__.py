"""Panel demand forecasting on Spark.

Daily sales of many (store, item) series are kept long and sparse; every
feature is a conditional aggregate over ``lag = datediff(cutoff, date)``
computed for all forecast cutoffs in one pass, and one gradient-boosted
model per forecast day is trained.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
