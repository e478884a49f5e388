"""Readers for landed log files, stored tables and broker topics."""
