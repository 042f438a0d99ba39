"""Readers and writers: tables, stored results, topic envelopes, Turtle."""
