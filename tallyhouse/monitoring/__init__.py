"""Monitoring for warehouse health, logs, and the volume and timeliness of incoming data."""
