"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of documents or web pages:

* ``packing``         best-fit packing of tokenised documents into sequences
* ``digests``         similarity digests of whole texts
* ``url_rules``       allow and block decisions that follow URL aliases
* ``warc``            writing and reading Zstandard-compressed WARC archives
* ``licenses``        finding licence notices in texts
* ``simhash``         grouping near-duplicate documents
* ``decontaminate``   finding benchmark items inside documents
* ``line_quality``    learned document quality from labelled lines
* ``token_edits``     token counts that follow edits
* ``main_text``       extracting the article from a web page
* ``merkle``          proving row by row that a copy of a dataset is unchanged
* ``sentence_pieces`` SentencePiece ids of texts, and back
* ``periodic_runs``   passages that repeat themselves

``queries`` applies them to the tables of a data folder.
"""
