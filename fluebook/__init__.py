"""PySpark analytics for a registry of industrial installations and their annual emissions."""

__version__ = "0.1.0"
