"""Operators that clean, score and pack text for language-model training.

Each module holds one operator, general in its inputs, and one job over the
stored tables, a function of (spark, base_dir).
"""
