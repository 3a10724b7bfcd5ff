"""Mine collocations (phrases of strongly associated words) using prefix-free parsing.

``chunks`` parses texts into a chunk dictionary, ``counts`` counts phrases in that dictionary,
``sieve`` provides a Bloom filter that prunes infrequent phrases before the shuffle, and ``mining``
is the Spark job that scores and ranks the results.
"""
