"""Operators that prepare a corpus for language model training: extraction, filtering, deduplication and packing.

Each module implements one DataFrame operator. ``queries`` applies them to a directory of corpus tables.
Invalid UTF-8 bytes are replaced with U+FFFD, except in exact deduplication, which does not decode the text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
