"""Find households missing from a voter roll using address linkage and spatial analytics on PySpark."""

import sys

from pyspark import cloudpickle

from rollgap.settings import Settings

__all__ = ["Settings"]

# Pickle task functions by value, so executors need NumPy, pandas and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
