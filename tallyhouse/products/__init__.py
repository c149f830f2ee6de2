"""Catalogue reconciliation against orders, and market basket analysis."""
