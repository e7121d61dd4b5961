"""Write and log side outputs that need an operator's attention."""

import logging

from pyspark.sql import DataFrame

from calltide.sources.scratch import save

_LOG = logging.getLogger("calltide")
_MAX_LOGGED_ROWS = 20


def write_report(df: DataFrame, path: str, level: int = logging.WARNING) -> None:
    """Write ``df`` as a table and log a sample of its rows."""
    log_sample(save(df, path), path, level)


def log_sample(df: DataFrame, path: str, level: int = logging.WARNING) -> None:
    """If ``df`` is not empty, log its first few rows and the ``path`` of the full report."""
    sample_rows = [row.asDict() for row in df.take(_MAX_LOGGED_ROWS)]
    if sample_rows:
        _LOG.log(level, "reported in %s, beginning with %s", path, sample_rows)
