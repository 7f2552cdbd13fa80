"""Landed web-API responses: one row per call with its key, HTTP status,
fetch time and body text.

A response is usable when its status is 200 and its body parses as JSON. The
body is parsed once into a VARIANT and typed fields are read from it, so a
truncated or HTML body becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parsed_body(body: Column) -> Column:
    """The body as a VARIANT; NULL when it is not JSON."""
    return F.try_parse_json(body)


def usable(responses: DataFrame) -> DataFrame:
    """Usable responses with the parsed body in column ``doc``."""
    return (responses.where(F.col("status") == 200)
            .withColumn("doc", parsed_body(F.col("body")))
            .where(F.col("doc").isNotNull()))


def field(doc: Column, path: str, type_ddl: str) -> Column:
    """A typed field of a parsed body; NULL when absent or of another type."""
    return F.try_variant_get(doc, path, type_ddl)


def latest(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Per key, the ``values`` of the row with the greatest ``order`` tuple.

    A max over a struct aggregates partially before the shuffle, so a key
    fetched many times never gathers its rows in one task.
    """
    fields = list(dict.fromkeys(order + values))
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])
