"""Entity resolution: find ids that refer to the same customer, within or across source systems."""
