"""Operators that prepare text, web pages and vectors for training language models.

Each module holds one operator with its general interface and a thin job
``job(spark, data_dir)`` that applies it to a whole table:

- ``near_dedup``: near-duplicate documents by weighted minhash signatures.
- ``toxicity``: abusive documents by a learned lexicon, misspellings included.
- ``pieces``: subword encoding and decoding by matching every piece at once.
- ``token_counts``: document token counts over a shared prefix tree.
- ``line_dedup``: removal of runs of lines repeated from earlier documents.
- ``packing``: packing of documents into fixed-length training sequences.
- ``pseudonyms``: format-preserving pseudonyms for personal data.
- ``top_k``: exact inner-product search by refining score histograms.
- ``page_text``: main text of web pages without site templates.
- ``vector_dedup``: near-duplicate vectors by their nearest reference points.
- ``filter_audit``: what document filters remove, in every order they may run.
- ``url_rules``: allow and block rules for web addresses, matched all at once.
- ``resampling``: documents drawn towards the word distribution of a target text.
"""
