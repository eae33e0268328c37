"""Operators that prepare a text corpus for training language models.

``embedding_dedup``  near-duplicate vector detection using rotated binary codes
``simhash``          near-duplicate text detection using a Gray-order fingerprint index
``line_dedup``       corpus-wide deduplication of multi-line chunks
``imatch``           document fingerprinting from mid-frequency terms
``secret_scan``      an incremental ledger of the credentials in every version of every file
``language_id``      language identification using prediction by partial matching (PPM)
``toxicity``         a subsequence-kernel classifier for insults
``piece_codec``      SentencePiece encoding and decoding
``token_counts``     unigram token counting without materializing tokens
``packing``          fixed-length sequence packing with little padding
``queries``          queries that apply each operator to the tables in a data directory

The rest of the library does not depend on this package.
"""
