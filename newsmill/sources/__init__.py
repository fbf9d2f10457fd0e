"""Readers and writers: manifests, mirrors, archives, cleaned-page files, ledgers and tables."""
