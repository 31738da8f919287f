"""Corpus preparation for language model training: filtering, deduplication and packing.

The text operators take a DataFrame with an integer `doc_id` column and a `text` column, and handle
edge cases consistently:

- Null text is treated as an empty string. Text is never truncated.
- Rows with a null `doc_id` cannot be referenced, so they are excluded from processing and output.
- Rows with the same id and text count as one document, and each receives that document's result.
  Rows with the same id but different text are separate documents.
- Ties are broken by the lowest `doc_id`.
- Empty input produces an empty result with the usual schema.
- Other columns are ignored, regardless of their names, unless an argument references them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
