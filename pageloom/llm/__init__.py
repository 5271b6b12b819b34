"""Prepare a text corpus for training a language model.

Filtering: ``url_filter``, ``quality_rules`` and ``discriminant``. Deduplication: ``line_chunks``,
``near_duplicates``, ``suffix_index`` and ``embedding_duplicates``. Training input: ``mixing``, ``packing``
and ``token_files``. ``queries`` applies each of them to a directory of tables.

Documents are rows with an integer ``doc_id`` and a ``text`` column. The rest of the library does not depend on
this package.
"""
