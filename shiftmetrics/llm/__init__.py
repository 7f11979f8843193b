"""Text corpus preparation for language model training: filtering, deduplication, scoring, packing and sharding.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

* null text is treated as empty, text is never truncated, and empty input produces empty output;
* other columns pass through, except that an output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
