"""Loads delivered files into typed tables batch by batch, recording an outcome for every row."""
