"""Operators that prepare a text corpus for language model training.

They take a DataFrame of documents with an integer ``doc_id`` and a string ``text``.

================ ===================================================================
``warc``         write pages to WARC files and read them in parallel splits
``quality``      document statistics, heuristic rules and monotonic boosted trees
``exact_dedup``  incremental exact deduplication against immutable snapshots
``near_dedup``   cluster near-duplicates using MinHash with tensored banding
``pii``          detect and redact personally identifiable information
``licenses``     detect license notices and evaluate license expressions
``toxicity``     compression-based text classification with two dictionaries
``mixing``       upsample and downsample sources to match their target weights
``sharding``     split a corpus into contiguous shards of equal byte size
``bpe``          encode and decode with a byte-level BPE vocabulary
``collocations`` strongly associated phrases, counted in a weighted de Bruijn graph
``chat``         apply chat templates, build loss masks and validate turn order
``resampling``   sample documents to match a target distribution
``jobs``         ready-made jobs that run each operator on a directory of tables
================ ===================================================================
"""
