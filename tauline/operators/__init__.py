"""Reusable DataFrame transformations.

The modules at this level are domain-agnostic; the ``panel`` and ``transactions`` subpackages
apply them to panel and transaction data.
"""
