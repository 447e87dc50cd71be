"""Readers of landed data and writers of layer tables."""
