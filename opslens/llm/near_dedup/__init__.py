"""Near-duplicate detection on word shingles with SuperMinHash.

``signatures`` sketches texts, ``verification`` checks candidate pairs against full shingle sets,
``union_find`` computes connected components, and ``groups`` is the Spark job that orchestrates them.
"""
