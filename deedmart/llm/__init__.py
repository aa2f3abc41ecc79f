"""Training data preparation: filtering, deduplication, mixing, formatting and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as empty, empty input produces empty output, and every
row gets a result, including duplicates and rows with a null id. Extra columns pass through
unchanged, except that a column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
