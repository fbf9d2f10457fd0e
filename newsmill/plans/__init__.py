"""Batch jobs: each reads its sources, chains operators and writes its outputs."""
