"""Distributed training and inference for neural networks and linear models.

Spark partitions the rows, NumPy does the matrix arithmetic inside each task, and only
model-sized aggregates are collected to the driver.
"""
