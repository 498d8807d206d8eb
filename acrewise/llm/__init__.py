"""Text corpus preprocessing for language model training, from raw pages to stored token IDs.

Nothing else in the library imports this package. Its operators read only the columns they
reference explicitly, so other input columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
