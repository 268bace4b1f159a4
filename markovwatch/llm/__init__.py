"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames, works on whole texts and keeps
its memory bounded by one batch of rows. ``queries`` holds one ready-made job
per operator; nothing else in the library imports this package.
"""
