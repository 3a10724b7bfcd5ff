"""SentencePiece encoding and decoding.

``model`` parses a model file, ``viterbi`` implements the streaming search, and ``codec`` applies
both to DataFrames.
"""
