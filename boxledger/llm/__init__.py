"""Prepare text corpora for language model training: scoring, deduplication, scanning, mixing and sharding.

Documents are rows with an integer `doc_id` and a `text`. Unless documented otherwise, an operator returns every input
row with its output columns added. An output column overwrites any input column of the same name; all other columns
pass through. Null text is treated as empty, and texts are always processed in full.
"""

from boxledger.session import register_pickle_by_value

register_pickle_by_value(__name__)
