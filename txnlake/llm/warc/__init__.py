"""Read and write WARC 1.1 archives, and assemble their records into captures.

Fetching a page produces a request, a response and a metadata record, which reference each other
through ``WARC-Concurrent-To`` and may be stored in different files.
"""
