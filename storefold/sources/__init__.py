"""Readers of landed inputs and the bronze lake, and writers of bronze and quarantine."""
