"""Preparing text for language-model training: cleaning, near-duplicate removal,
decontamination, masking of personal data, chat formatting, packing and search.

Each module holds one operator with a general interface; :mod:`roadlake.llm.jobs` applies
them to whole tables.
"""
