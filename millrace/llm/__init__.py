"""Operators that prepare text for training language models: filtering, deduplication, scans and mixing.

Each takes a DataFrame of documents (``doc_id``, ``text`` and, where relevant, ``source``) and follows this contract:

- There is one output row per input row. Empty input produces empty output, and duplicate rows get identical results.
- The output has the input columns followed by the operator's columns, which overwrite input columns of the same name.
  All other columns pass through unchanged, regardless of name.
- Null text is treated as empty. Text is never truncated.
- Rows with the same ``doc_id`` count as one document. A null ``doc_id`` sorts last, and a null ``source``
  is treated as a separate source.
- Operators that aggregate across documents scan their input more than once, and again after executor loss. The input
  should be a materialized table that returns the same rows in the same order on every scan.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need the library installed. Classes are serialized in full, so
# those used in tasks must not reference the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
