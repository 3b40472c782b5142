"""Link analysis of large directed web graphs on Spark DataFrames."""

from linkrank.graph import Graph
from linkrank.session import build_session

__all__ = ["Graph", "build_session"]
