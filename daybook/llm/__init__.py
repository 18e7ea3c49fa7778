"""Operators that prepare a text corpus for training language models.

====================  ==========================================================================
``minhash``           Groups near-duplicate documents.
``hyperplanes``       Groups near-duplicate embeddings.
``line_chunks``       Deduplicates chunks of consecutive lines across the corpus.
``fingerprints``      Fingerprints texts to estimate the containment of one in another.
``quality``           Trains a document quality classifier on labelled examples.
``personal_data``     Detects PII such as email addresses, card numbers and names.
``secret_scan``       Detects passwords, keys and high-entropy tokens.
``curriculum``        Mixes sources using weights that vary during training.
``pieces``            Encodes texts with a SentencePiece model, keeping offsets, and decodes them.
``token_counts``      Counts tokens.
====================  ==========================================================================

Documents have an integer ``doc_id`` and a ``text``. A *word* is a sequence of characters other than
ASCII whitespace. Columns added by an operator replace input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
