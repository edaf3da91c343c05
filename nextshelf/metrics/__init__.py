"""Evaluation metrics for candidate tables, click models and list rankers."""
