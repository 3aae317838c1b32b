"""Warehouse jobs: setup, bronze load, silver load, gold publish, and a full refresh that runs them all."""
