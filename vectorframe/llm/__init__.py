"""Jobs that prepare text corpora for training language models: tokenizing,
token accounting, deduplication, quality scoring, secret scanning, mixing,
sharding and exact vector search.

Every module is a Spark job over DataFrames.  Kernels that run inside tasks
take Arrow batches and return Arrow batches; their memory is bounded by a
batch, never by a key, a source or a group of copies.
"""
