"""Operators that prepare text and embeddings for LLM training. The rest of the library does not depend on them."""

import sys

from pyspark import cloudpickle

# Pickle these operators' NumPy code by value with each task, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
