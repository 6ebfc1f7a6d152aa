"""Failover between equivalent data sources."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


class NoSourceError(RuntimeError):
    """None of the given sources could be read."""


def read_first_available(
    sources: Mapping[str, Callable[[], DataFrame]],
) -> tuple[str, DataFrame]:
    """Return the name and DataFrame of the first readable source, logging a warning per failure.

    Spark reads lazily, so each source is checked with a count. This opens all of its files; for
    Parquet it reads only the footers.
    """
    for name, read_source in sources.items():
        try:
            df = read_source()
            logger.info("source %s holds %d rows", name, df.count())
            return name, df
        except Exception as exc:
            logger.warning("source %s cannot be read: %s", name, exc)
    raise NoSourceError(f"none of these sources can be read: {', '.join(sources)}")
