"""Readers and writers: raw catalog text, typed tables, polls, samples, reports."""
