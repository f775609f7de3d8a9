"""Preparation of training text: filtering, de-duplication, extraction, tokens and packing."""
