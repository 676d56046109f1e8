"""Text corpus preprocessing for language model training.

``quality``         quality signals, with thresholds per language and source from quantile sketches
``toxicity``        linear classifier on character n-grams scaled by naive Bayes ratios
``near_duplicates`` near-duplicate clustering with SimHash and multi-index hashing
``fingerprints``    weighted SimHash fingerprints and neighbour search, without Python workers
``pii``             detection of PII and the terms that indicate it, without Python workers
``language_model``  n-gram scoring with deleted interpolation
``bpe``             byte-level BPE encoding and decoding
``token_counts``    token counts updated incrementally from signed deltas
``packing``         best-fit packing of documents into training sequences
``token_store``     token IDs stored as indexed Parquet
``conversations``   minimum-cost repair of chat transcripts, using a graph of shared suffixes
``manifest``        Merkle tree over the corpus, with an inclusion proof for each document
``sharding``        deterministic shuffle into balanced shards, without Python workers
``jobs``            jobs that run each of the above on a folder of input tables

Documents are rows with ``doc_id`` and ``text``. In all modules, null text is treated as empty, texts are never
truncated, and a column added by an operator replaces any input column of the same name.
"""
