"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization.

A *corpus* is a DataFrame with an integer ``doc_id`` and a ``text`` column. Operators read only the
columns they need, so extra columns are allowed. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
