"""Text preprocessing for language-model training: filtering, deduplication, decontamination, tokenising and packing.

Operators take *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``. Other columns, regardless of
their names, never affect a result unless the operator is configured to read them.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
