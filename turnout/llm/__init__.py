"""Operators that prepare training data for language models.

``quality``       filter documents by repetition and tokenizer fertility
``jaccard_join``  find near-duplicates with an exact similarity join using signature trees
``secret_scan``   detect and mask credentials
``licenses``      detect license notices
``mixing``        mix sources to target weights
``token_counts``  count tokens without generating token IDs
``piece_coding``  SentencePiece encoding and decoding
``quotations``    thread messages by quoted text and format them as chats
``pivot_search``  exact top-k search over embeddings
``warc``          write and read indexed web archives

``queries`` applies each of them to a folder of tables. Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
