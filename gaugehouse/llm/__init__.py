"""Text corpus preparation for language model training: filtering, deduplication, mixing and encoding.

The operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. They share these conventions:

- Words are delimited by ASCII whitespace. Null text is treated as an empty string.
- Texts are never truncated, regardless of length.
- Each input row produces one output row, including duplicates. Empty input produces empty output.
- Other columns pass through, unless they share a name with an output column, which overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
