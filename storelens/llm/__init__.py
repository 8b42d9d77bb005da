"""Operators for preparing language-model training data: archives, cleaning, deduplication, mixing, tokens, scoring.

Functions that run in Python workers are shipped by value, so executors need the third-party libraries only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
