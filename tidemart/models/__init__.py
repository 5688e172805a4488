"""Visitor behavior models, with separate functions for training and inference."""
