"""Readers of the stored tables and of raw CSV drops and dump listings."""
