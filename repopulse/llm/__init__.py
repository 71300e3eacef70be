"""Preparing text corpora for language-model training.

Each module holds one operator as functions from DataFrame to DataFrame:

========================  ==========================================================
``toxicity``              character n-gram classifier scaled by naive Bayes ratios
``simhash``               near-duplicate groups by fingerprint distance
``warc``                  WARC archives: writer and salvaging reader
``chat``                  heterogeneous chat layouts to one marked-up training text
``url_filter``            host and path rules, then a character language-model ratio
``token_files``           token ids in framed binary files with an offset index
``quality``               text statistics and weakly supervised quality rules
``secrets``               credential patterns and a Markov test for random strings
``decontaminate``         benchmark passages found by multi-pattern search
``packing``               documents packed into fixed-length training sequences
``turn_repair``           damaged conversations mended by the cheapest edits
``main_text``             the article of a web page without what surrounds it
``merkle``                a manifest that pins every row, and proofs that climb to its top
========================  ==========================================================

``jobs`` applies each of them to the tables of a data folder.
"""
