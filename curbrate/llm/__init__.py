"""Training data preparation for language models: cleaning, deduplication, mixing and packing.

This package is independent of the pricing code. It uses the library's general helpers, and nothing
else in the library imports it. `README.md` in this folder describes the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
