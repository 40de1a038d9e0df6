"""Reconcile a plant's stock documents with an ERP ledger on Spark, and repair discrepancies."""

__version__ = "0.1.0"
