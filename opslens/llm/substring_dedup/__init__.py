"""Substring deduplication using suffix arrays built by prefix-free parsing.

``parsing`` splits texts into phrases, ``dictionary`` ranks the distinct phrases and their suffixes,
``suffix_order`` combines that with the parse's suffix order, and ``repeats`` is the Spark job.
"""
