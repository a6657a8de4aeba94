"""Text preprocessing for LLM training: filtering, deduplication, tokenisation and archiving.

Operators take a DataFrame with ``doc_id`` and ``text`` and read only those columns, so additional
columns can have any name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
