"""Operators that prepare text for training language models.

Extraction, language labels, duplicate removal at three grains, benchmark
decontamination, model-based scores and packing.  Each module holds one operator with
its own interface; ``jobs`` applies them to the tables of a data folder.
"""
