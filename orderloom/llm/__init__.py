"""Operators that turn a text corpus into training data for language models.

Each operator takes a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as empty, invalid UTF-8 is replaced with U+FFFD, and text is never truncated.
- Other columns are ignored or passed through, regardless of their names.
- IDs may be duplicated or null. Each row gets its own result, and null IDs sort first.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
