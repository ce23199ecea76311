"""Text corpus preprocessing for language model training: scanning, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as empty, and empty input produces an empty result with the usual schema.
- Columns that an operator does not reference are ignored, regardless of their names.
- Row-level operators (secrets, toxicity, tokens, language) return one row per input row.
- Cross-document operators (deduplication, mixing) return one row per ID. When IDs are duplicated, all of them
  select the same row. Rows with a null ID cannot be referenced and are dropped.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only the third-party dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
