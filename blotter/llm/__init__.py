"""Prepare text corpora for language model training: filter, deduplicate, tokenize and pack."""

from blotter.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
