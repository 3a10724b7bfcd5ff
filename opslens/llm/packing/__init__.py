"""Pack documents into fixed-capacity training sequences without unnecessary splits.

``tokens`` tokenizes documents and splits them into pieces, ``plan`` computes a bin-packing plan
from a histogram of piece lengths, and ``sequences`` applies that plan to the pieces.
"""
