"""Operators for preparing text corpora for language-model training: extraction, deduplication,
decontamination, licence and toxicity scoring, packing and web archives.

Operators take and return DataFrames; :mod:`cauce.llm.queries` applies them to whole tables.
"""
