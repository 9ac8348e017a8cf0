"""Composite entity keys. An id is unique only within its tenant (``client``)."""

USER_KEY = ["client", "user_id"]
WORKSPACE_KEY = ["client", "workspace_id"]
REPORT_KEY = ["client", "report_id"]
