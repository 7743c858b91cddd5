"""Operators that prepare text corpora, conversations and embeddings for training language models.

Document operators take a DataFrame with ``doc_id`` and ``text`` and process each text in full.
Tasks work in batches of a few megabytes, so memory usage scales with the longest text rather than
the table size. Nothing else in Treemill depends on this package.
"""
