"""Extract data from remote services to bronze. A failed tenant is logged and does not block others."""
