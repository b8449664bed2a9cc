"""Preparing text for language-model training: quality, toxicity, de-duplication,
decontamination, token counts, archives and source mixing.

Every operator takes DataFrames and returns one; a ``*_job(spark, root)`` beside it
applies the operator to a folder of tables. Operators pick the columns they need by
name, so further columns of the input, whatever they are called, do no harm. Unless an
operator says otherwise a NULL text counts as an empty one.
"""
