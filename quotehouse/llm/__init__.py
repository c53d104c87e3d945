"""Preparing text corpora for language-model training: filtering, de-duplication,
mixing, packing, sharding, token files and vector search, as Spark jobs over a
table of documents (doc_id, text, lang, source, n_chars).

Operators take DataFrames and read only the columns they name, so extra columns
never clash with their own; :mod:`quotehouse.llm.queries` applies them to a folder
of tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job, which need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
