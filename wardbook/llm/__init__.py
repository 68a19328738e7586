"""Text preprocessing for language model training: cleaning, filtering, deduplication and packing.

Row-wise operators preserve all rows and columns, overwriting any input column that has the same name
as an output column. Cross-document operators read only ``doc_id`` and ``text``, following the rules of
``corpus.normalize_documents``, and return a separate table.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
