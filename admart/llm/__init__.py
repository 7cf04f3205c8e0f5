"""Preparation of training text for language models: near-duplicate search,
filters, decontamination, scoring, chat formatting and token files.

Each module holds one operator with a general interface on DataFrames and the
thin job that applies it to the tables of a folder.
"""
