"""Readers and writers: named tables, landed CSV logs, the store, stage
files, JDBC and the synthetic load-test generator."""
