"""Prepare text corpora for training language models.

The operators filter, deduplicate, decontaminate, mix, shard and format documents. `jobs` applies
each of them to a folder of tables. Nothing else in the library depends on this package.
"""

from turnpoint.operators.arrays import register_pickle_by_value

register_pickle_by_value(__name__)
