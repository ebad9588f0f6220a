"""Operators that turn raw text into training data: filtering, scoring, deduplication, encoding and packing.

Words are delimited by ASCII whitespace, lines end at a line feed, and null text is treated as empty.
Output columns overwrite input columns of the same name.
"""
