"""Prepare a text corpus for training a language model: filter, deduplicate, mix and tokenize it.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- empty input produces an empty result with the usual schema;
- extra columns pass through, except that an output column replaces one of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
