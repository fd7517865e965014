"""Readers of raw study inputs and writers of study tables."""
