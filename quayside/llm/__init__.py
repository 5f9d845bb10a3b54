"""Operators that prepare text and vector corpora for model training.

Functions that run in Python workers are shipped with the job, so executors
need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
