"""Preparation of training text: extraction, filtering, de-duplication, mixing and packing."""
