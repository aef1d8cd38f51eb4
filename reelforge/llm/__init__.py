"""Preparation of text, pages and vectors for training language models.

Each module holds one operator: DataFrame in, DataFrame out.  ``jobs`` has the
named jobs that apply them to whole tables.

Functions that run in Python workers are shipped by value, so executors need
the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
