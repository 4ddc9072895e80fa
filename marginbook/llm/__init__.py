"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, null text is treated as empty, text is never truncated, null or duplicate ``doc_id``
values are passed through, empty input produces empty output, and other columns are never read.
Columns added by an operator overwrite input columns of the same name.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value to ship its code with tasks, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
