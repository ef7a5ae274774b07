"""Preparation of text, page, vector and chat tables for training language models."""
