"""Tag message tables with city, district, state and country on Spark."""

from placetag.operators.delimited import DelimitedResolver, DelimitedRules
from placetag.operators.nearest import NearestCityIndex
from placetag.operators.spans import SpanResolver
from placetag.session import build_session

__all__ = [
    "DelimitedResolver",
    "DelimitedRules",
    "NearestCityIndex",
    "SpanResolver",
    "build_session",
]
