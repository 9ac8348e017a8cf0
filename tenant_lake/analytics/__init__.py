"""Reports on inventory, access, usage, cost and data lake operations."""
