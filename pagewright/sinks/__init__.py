"""Writers for stages, databases, keyed tables and metrics logs."""
