"""Maintenance jobs: backups, staging retention, order archiving and log housekeeping."""
