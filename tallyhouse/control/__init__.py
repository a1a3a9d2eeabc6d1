"""Run control: job tracking in the audit log, the error log and the run statistics table."""
