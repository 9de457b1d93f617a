"""Corpus preparation for language model training.

Filters: ``quality``, ``language``, ``toxicity`` and ``decontamination``. Deduplication: ``simhash``
and ``jaccard`` for documents, ``line_dedup`` for lines, ``substrings`` for passages and
``spelling`` for words. Formats: ``warc`` for web archives, ``fill_in_middle`` for infilling,
``bpe`` for token ids and ``token_files`` for packed training files.

Operators take documents with ``doc_id`` and ``text`` columns and handle edge cases consistently:

- Null text is treated as an empty string, and texts are never truncated.
- Documents are ordered by ``doc_id``, nulls last, with a hash of the text as the tiebreaker, so
  results do not depend on partitioning.
- Rows with the same ``doc_id`` and ``text`` count as one document, and each row gets its result.
- Other columns pass through, except that an output column overwrites one with the same name.
- An empty DataFrame produces an empty result with the usual schema.
"""
