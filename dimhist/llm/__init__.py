"""Operators that prepare training data for language models. Nothing else in the library imports them.

==================== ==========================================================================
``near_dedup``       Near-duplicate clustering with an inverted index of MinHash signatures
``sentence_pieces``  SentencePiece encoding and decoding with vectorised merge rounds
``quality``          Quality classifier on hashed word n-grams, trained with FTRL
``learned_index``    Approximate nearest neighbour search with learned partitions
``sharding``         Shard assignment with a weighted hash tree of regions, racks and shards
``mixing``           Source mixing to target weights by Sainte-Lague apportionment of blocks
``url_filter``       URL rules, with trust and distrust propagated over the host link graph
``secret_scan``      Secret detection in text, with a random forest to filter false positives
``voronoi_search``   Exact top-k search with a Voronoi kNN join
``line_dedup``       Line deduplication with one run-length encoded keep bitmap per document
==================== ==========================================================================
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
