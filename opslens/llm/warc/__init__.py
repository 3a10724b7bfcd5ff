"""WARC 1.1 archives: the record format (``records``) and sharded I/O (``archive``)."""
