"""Training-text operators: cleaning, deduplication, decontamination, formatting and packing of documents.

Each module holds one operator as functions from DataFrames to a DataFrame.
Work on whole texts runs in Arrow batches with numpy (``text_arrays``);
joins, grouping and shuffles are Spark's.
"""
