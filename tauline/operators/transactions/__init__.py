"""Operators on card transactions: cleaning, profiling and preparing them for models."""
