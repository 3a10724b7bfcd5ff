"""Counting tokens with a byte-level BPE tokenizer that is compiled into a finite-state transducer.

``automata`` states the tokenizer's two steps as machines, ``transducer`` compiles their product
into a table, and ``counts`` runs that table over chunks of text in parallel.
"""
