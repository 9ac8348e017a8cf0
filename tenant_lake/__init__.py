"""A multi-tenant Spark data lake for BI workspace content, access, usage and cost."""

from tenant_lake.session import configure, get_session
from tenant_lake.sources.inputs import Inputs
from tenant_lake.sources.lake import Lake

__all__ = ["Inputs", "Lake", "configure", "get_session"]
