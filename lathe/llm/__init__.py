"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and a thin report
function ``(spark, data_dir) -> DataFrame`` over the ``documents`` or
``embeddings`` table:

* ``secrets`` - credential patterns plus a linear-chain conditional random field.
* ``packing`` - windows filled with lexically similar documents.
* ``near_dup`` - near-duplicate groups by a chosen-path similarity join.
* ``separators`` - document boundaries in flat token files.
* ``licenses`` - licence notices by an exact set-similarity join.
* ``exact_dup`` - equal texts by counting quotient filters.
* ``sharding`` - even shards from size-weighted sampled splitters.
* ``toxicity`` - a factorization machine over hashed terms.
* ``mixing`` - copies per document that meet source weights.
* ``neighbours`` - nearest vectors from rotated one-bit codes.
* ``repeats`` - passages that come twice anywhere, by sorted suffixes (``suffixes``).
* ``runs`` - phrases repeated back to back, by a dictionary of basic factors.
* ``dialogues`` - the cheapest edits that repair a conversation's structure.
"""
