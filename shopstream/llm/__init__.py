"""Preparation of training text: de-duplication, filtering, mixing, tokens."""
