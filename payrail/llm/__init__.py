"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames, and a job
``job(spark, base_dir) -> DataFrame`` that applies it to the tables of a folder:

* ``toxicity``      - class-conditional Kneser-Ney models.
* ``simhash``       - near-duplicate groups through anchor points.
* ``contamination`` - benchmark passages found by one Aho-Corasick scan.
* ``mixing``        - sources mixed to target weights in fixed-length blocks.
* ``sharding``      - balanced shards by sampled splitters.
* ``winnowing``     - document fingerprints.
* ``suffixes``      - repeated byte strings by deep-shallow suffix sorting.
* ``windows``       - repeated word windows in super-k-mer buckets.
* ``suffix_tree``   - text likelihood under a probabilistic suffix tree.
* ``chat``          - chat formatting with typed content parts.
* ``minhash``       - near-duplicate groups through an LSH forest, confirmed on full shingle sets.
* ``spelling``      - spelling variants found through pivotal bigrams.
* ``ranking``       - ranked lexical search by exact matrix products.
"""
