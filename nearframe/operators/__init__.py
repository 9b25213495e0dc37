"""Storage-agnostic DataFrame-to-DataFrame operators.

The operators share these column conventions:

records  ``collection_name, id, seq, page_content, embedding, metadata``
queries  ``collection_name, query_id, embedding, k`` and additional options
changes  the record columns, ``op`` and ``metadata_filter``
hits     the query's columns, then ``rank, distance`` and the record's ``seq, id``
"""
