"""Readers and stores: uploaded files, generic table loading and the persistent score table."""
