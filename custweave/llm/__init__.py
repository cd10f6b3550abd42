"""Prepare text corpora for language model training: extraction, filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with a bigint `doc_id` and a string `text`. Unless documented otherwise:

- Null text is treated as an empty string, and empty input produces empty output.
- A null `doc_id` sorts first and remains null in the output.
- Each input row produces one output row. Rows with the same `doc_id` and `text` produce identical results.
- Other columns are never read, regardless of their names. Filters pass them through unchanged; reports drop them.
"""

from custweave.workers import register_pickle_by_value

register_pickle_by_value(__name__)
