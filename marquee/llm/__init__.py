"""Preparation of text corpora for language-model training.

Every module is one operation over a table of documents, examples or
conversations: ``exact_copies``, ``near_copies``, ``repeated_spans``,
``benchmark_overlap``, ``toxicity``, ``quality``, ``quality_rules``, ``language``,
``packing``, ``chat_format``, ``token_files``, ``prefix_trie`` and ``merkle``.
``queries`` applies them with production settings to the tables of a data folder.
"""
