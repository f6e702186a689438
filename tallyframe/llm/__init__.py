"""Operators that turn a corpus into training data for language models.

Each module holds one operator on DataFrames; ``queries`` applies them to whole
tables in a folder and reduces their output to digests. Text passes through
Python in Arrow batches where a step is not relational; partitioning, shuffles,
joins and aggregation are Spark's.

* ``token_files`` - documents as bit-packed token ids in binary files
* ``bpe``         - byte-pair encoding and decoding with a compiled automaton
* ``chat``        - conversations as marked text with a loss mask
* ``scoring``     - log-probability of texts under a log-bilinear model
* ``line_runs``   - removal of repeated runs of lines
* ``quality``     - keep or reject documents by rules and a likelihood ratio
* ``repeats``     - removal of byte strings that occur earlier in the corpus
* ``simhash``     - groups of near-duplicate documents by fingerprint
* ``chosen_path`` - groups of near-duplicate documents by common word sequences
* ``periodic``    - removal of words that repeat with a fixed period
* ``prefix_trie`` - the tree of conversation beginnings
* ``warc``        - web archive files and their merged capture index
* ``overlap``     - documents that contain benchmark items
"""
