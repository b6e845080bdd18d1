"""jsonloom: schemaless JSON-lines ingestion on Spark.

Reads search-index exports (one JSON hit per line) from files or message
topics, unwraps and enriches each document without a schema, and loads the
results into Spark tables or an analytical warehouse, with a report per load.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark
built-in expressions, so the same code runs in batch and in Structured
Streaming.
"""

__version__ = "0.1.0"


def sql_text(name: str) -> str:
    """Text of one of the package's DuckDB SQL statements (``<name>.sql``).

    They state, over the raw capture tables, what some table jobs return, and
    are used to check those jobs independently of Spark.
    """
    from importlib import resources
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
