"""Batch jobs that compose operators, write the results and maintain the audit records."""
