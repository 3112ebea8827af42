"""Preparing text corpora for language-model training.

One module per operation: near-duplicate documents (``ngram_join``), document
fingerprints (``order_minhash``), likelihoods (``lattice_lm``), nearest binary
codes (``hamming``), repeated passages (``substrings``), web archives
(``warc``), quality (``quality``), sequence packing (``packing``), source
mixing (``mixing``), URL rules (``url_rules``), chat templates
(``chat_format``), shared beginnings of conversations (``prefix_trie``) and the
interaction of filters (``filter_audit``). ``queries`` applies each to
the tables of a source folder.
"""
