"""Time-series analysis and forecasting for panel data (many keyed series per table) on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so they ship with the job. Executors need NumPy, pandas and PyArrow,
# but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
