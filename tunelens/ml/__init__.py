"""Test device classification: features, train/test splits, model training and evaluation."""
