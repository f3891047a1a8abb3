"""Jobs: each reads the landed tables below a data root and returns a DataFrame.

Every job takes ``(spark, root)`` first; other parameters have the
dashboard's defaults. Jobs that must leave tables behind
(quarantine, published topics, the serving table) write them below
``out`` or, when it is not given, below the session's shared
``spark.checkpoint.dir``.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Reference SQL (DuckDB dialect) stating what a job returns, by job name.

    Each ``<job>.sql`` beside the job modules reads the landed tables as
    views named after them. Tests compare the jobs with these statements.
    """
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
