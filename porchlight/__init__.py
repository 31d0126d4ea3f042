"""Porchlight: PySpark personalisation jobs for a property-listing app."""

__version__ = "0.1.0"
