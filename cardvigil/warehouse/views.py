"""Catalog views that let any SQL user query a table without this library."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import SparkSession

from cardvigil.specs import Columns


def define_view(
    spark: SparkSession,
    name: str,
    columns: Columns,
    location: str,
    folders: Collection[str],
    partition_by: Collection[str],
) -> None:
    """Create or update the view ``name`` to read exactly the given folders under ``location``.

    Every query resolves the view again, so no session holds a stale file listing. The ``partition_by``
    columns are parsed from folder names, and a filter on them still prunes whole files.
    """
    exprs, source = dict.fromkeys(columns, "NULL"), "WHERE false"
    if folders:
        partition_expr = "url_decode(replace(regexp_extract(_metadata.file_path, '=([^/=]*)/[^/]*$'), '+', '%2B'))"
        exprs = {
            column: partition_expr if column in partition_by else column
            for column in columns
        }
        path_glob = f"{location}/{{{','.join(folders)}}}".replace("`", "``")
        source = f"FROM parquet.`{path_glob}`"
    projection = ", ".join(
        f"try_cast({exprs[column]} AS {dtype}) AS {column}"
        for column, dtype in columns.items()
    )
    if schema := name.rpartition(".")[0]:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS SELECT {projection} {source}"
    )
