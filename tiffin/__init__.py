"""Tiffin: courier pay and restaurant settlements for a food-delivery platform, on Spark."""

__version__ = "0.1.0"
