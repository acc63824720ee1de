"""Registry of built-in queries, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from airledger import streaming
from airledger.plans import audits, fleet, loads, network, reports

PACKAGES = (loads, audits, reports, fleet, network, streaming)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
