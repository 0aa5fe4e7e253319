"""Operators over DataFrames: indexing, searching, links, archives, reports and learning."""
