"""Readers and writers: the receipt feed, catalogs, CSV exports, stores, run folders."""
