"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this package.  It registers itself for pickling by value, so its
Python functions travel with each task and executors need no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
