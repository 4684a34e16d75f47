"""Helpers for tables of documents: reading, held-out buckets, rows kept whole beside their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.sources.tables import read_table

__all__ = ["extended", "id_bucket", "join_by_hot_key", "read_table", "whole_rows"]

HOT_KEYS = 1000


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """A fixed bucket of a document: CRC-32 of the id's decimal text, modulo ``buckets``.

    Training and held-out documents are told apart by it. A null id counts as the empty text.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % buckets


def extended(fields: list[T.StructField], added: str) -> T.StructType:
    """A schema of ``fields`` followed by the columns that the DDL text ``added`` names."""
    return T.StructType([*fields, *T.StructType.fromDDL(added)])


def whole_rows(docs: DataFrame, text: str) -> DataFrame:
    """Each row packed into the column ``row``, with its ``text`` beside it.

    A filter that adds columns to these rows and unpacks them again can never clash with a name.
    """
    packed = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    return docs.select(packed.alias("row"), F.col(f"`{text}`").alias("text"))


def join_by_hot_key(rows: DataFrame, keyed: DataFrame, key: str, copies: str) -> DataFrame:
    """``rows`` inner-joined with ``keyed``, which holds each key once and its number of rows in ``copies``.

    Fewer than ``HOT_KEYS`` keys can have more than one row in ``HOT_KEYS`` each, so these are broadcast
    whatever the size of the tables. Only rows of the other keys are shuffled, and none of them is hot.
    """
    hot = F.col(copies) * HOT_KEYS > F.lit(rows.count())
    hot_keyed = F.broadcast(keyed.where(hot))
    others = rows.join(hot_keyed.select(key), key, "left_anti")
    return rows.join(hot_keyed, key).unionByName(others.join(keyed.where(~hot), key))
