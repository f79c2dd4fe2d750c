"""Readers and writers: input tables, JSON envelopes, stored tables, CSV and delivery."""
