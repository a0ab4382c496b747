"""Preparation of language-model training data: cleaning, de-duplication, scoring, token output.

Every operator takes a DataFrame with a document id and a text column and returns a
DataFrame; :mod:`ticketlake.llm.jobs` wires them to the document tables.
"""
