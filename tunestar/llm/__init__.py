"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator; ``jobs`` applies them to stored tables and
``corpus_pipeline`` (beside the package) chains them into one cleaning run.
"""
