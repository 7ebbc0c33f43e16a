"""Preparation of training text: filtering, deduplication, scans, tokenizing, packing."""
