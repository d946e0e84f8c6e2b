"""Reusable DataFrame operators: positions and slices, set algebra and
grouping, market baskets, feature encoders, model training and metrics."""
