"""Operators that prepare text, pages and embeddings for training language models.

Every operator takes DataFrames and returns one.  Those that look inside texts run numpy over whole Arrow
batches in the tasks, while Spark partitions, shuffles and joins the work.
"""
