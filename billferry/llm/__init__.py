"""Prepare a text corpus for training a language model: filter, deduplicate, tokenize, pack and shard.

Operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. Unless documented
otherwise, null text is treated as empty, text is never truncated, an empty DataFrame produces an empty
result, and output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
