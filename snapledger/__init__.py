"""Change data capture, history and reporting for financial transactions delivered as full snapshots without IDs."""

__version__ = "0.1.0"
