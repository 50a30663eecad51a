"""Readers for activity exports, catalogue answers, categories and sync state."""
