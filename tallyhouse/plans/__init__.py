"""Load plans: multi-job pipelines triggered manually or by a scheduler."""
