"""basketcast: weekly purchase-propensity jobs on Spark.

From order lines, weekly batch drops and the outlet and product dimensions the
library builds labelled customer x product x week panels, profiles them, splits
them by time, prepares features, fits classifiers, forecasts next week's
purchases, serves request tables, checks drift, processes batches incrementally
and scores predictions against what was really bought.  Everything is a lazy
DataFrame plan, so Catalyst and AQE choose the physical strategy.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
