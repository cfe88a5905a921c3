"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function from DataFrame to DataFrame:

* ``language``    word-level language labels by a linear-chain random field
* ``warc``        WARC records in seekable Zstandard bundles
* ``chat``        chat templates whose output parses back to its turns
* ``extract``     main text of HTML pages by message passing over the element tree
* ``mixing``      sampling towards source, language and topic shares
* ``substrings``  removal of long word passages that occur more than once
* ``minhash``     near-duplicate documents by weighted min-hashing
* ``packing``     documents into fixed-length token sequences
* ``winnow``      document fingerprints with a match guarantee
* ``neighbours``  near-duplicate embeddings by a refined neighbour graph
* ``periods``     stretches of text that repeat a few words over and over
* ``boilerplate`` quality rules, and lines that a host repeats on many pages
* ``negatives``   hard negatives for contrastive training

``arrays``, ``components``, ``storage`` and ``tiles`` are shared helpers; ``queries`` applies the operators to
whole table folders.
"""
