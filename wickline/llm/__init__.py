"""Text preprocessing for LLM training: archiving, filtering, deduplication and tokenization.

Each module implements an operator or one of its components, and `queries` applies the operators to
the tables in a data directory. Nothing else in the library depends on this package.
"""
