"""Streaming jobs over the sales feed landing folder."""
