"""Readers (and the topic writer): topics, named tables, landing folders."""
