"""Typed scans of the ticketing tables and writers for job results."""
