"""Prepare a text corpus for training a language model: extract, scan, filter, deduplicate, mix and shard.

Every operator takes a DataFrame and returns one. All operators follow these conventions:

* Null text is treated as an empty string, and input text is never truncated.
* Each input row is treated as a separate record, so duplicate rows give duplicate results. Only deduplication
  merges them.
* Empty input gives an empty result with the usual schema.
* Other columns are passed through unless a docstring says otherwise. An input column with the same name as an
  output column is overwritten.
"""
