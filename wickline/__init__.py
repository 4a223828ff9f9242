"""Research and live scoring of trading signals on one-minute candles, as Spark jobs."""

import sys

from pyspark import cloudpickle

from wickline.settings import Boosting, Grid, Pace, Sizing, Slippage, Strategy

__all__ = ["Boosting", "Grid", "Pace", "Sizing", "Slippage", "Strategy"]

# Pickle by value so the few functions that run in Python workers are serialized with their tasks
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
