"""Term distribution divergence between sources, using late string materialization.

``tallies`` pre-aggregates term counts within tasks, ``vocabulary`` assigns each retained term a
unique digest, ``distances`` compares sources in tiles, and ``audit`` runs the three as a Spark job.
"""
