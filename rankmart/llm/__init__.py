"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames. ``jobs`` holds one
``(spark, data_folder)`` function per operator.
"""
