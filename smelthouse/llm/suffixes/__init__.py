"""Exact substring deduplication against earlier documents, using a distributed merge sort of suffixes.

``dedup`` is the Spark job. Its tasks select suffixes with ``anchoring``, exchange them as front-coded sorted runs
with ``runs``, merge those with ``loser_trees``, and detect repeated substrings in the merged order with ``repeats``.
"""
