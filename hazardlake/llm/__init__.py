"""Operators that prepare text corpora for training language models.

Functions of this package that run inside Python workers travel with their
tasks, so the executors need numpy, pandas and the like, but no copy of it.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
