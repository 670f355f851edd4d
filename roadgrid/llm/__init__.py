"""Preparing text corpora for language-model training: duplicates, secrets, filters, scores, mixes and search.

Every operator takes DataFrames and returns a DataFrame. Ids and texts may be
null; columns an operator does not read are ignored or passed through.
"""
