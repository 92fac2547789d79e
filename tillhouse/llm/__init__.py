"""Text corpus preparation for model training: cleaning, deduplication, decontamination, mixing and storage.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. See ``documents`` for shared conventions.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
