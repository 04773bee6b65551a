"""Operators that turn a raw text corpus into training data: filtering, de-duplication, scoring, mixing and packing."""
