"""Inputs: staging tables and delivered delimited files."""
