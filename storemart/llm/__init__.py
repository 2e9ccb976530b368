"""Operations of a training-data pipeline: filters, classifiers, tokenisation,
near-duplicate detection, retrieval and packing over large text corpora.

Every operator takes DataFrames and returns a DataFrame; beside each stands a
query ``(spark, folder)`` that applies it to a whole stored table.
"""
