"""Batch jobs that apply the operators to a store's directories."""
