"""Helpers the operators share: words as columns, and tables kept between steps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.session import new_output_dir

#: The characters that separate words: tab, line feed, vertical tab, form feed, carriage return; and the space.
OTHER_BLANKS = "\t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of a text (runs of anything but ASCII white space); none for NULL."""
    spaced = F.translate(F.coalesce(text, F.lit("")), OTHER_BLANKS, " " * len(OTHER_BLANKS))
    return F.array_remove(F.split(spaced, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


#: Into how many groups ``dealt_by_key`` deals keys: as many small numbers are broadcast at most, some 30 MB.
KEY_GROUPS = 1 << 20


def dealt_by_key(rows: DataFrame, few: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose key ``few`` may have, and those whose key it surely does not have.

    Keys are dealt into groups, and only the numbers of the groups that ``few``
    has are broadcast, so no row moves.
    """
    group = F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS)).cast("int")
    taken = F.broadcast(few.select(group.alias("key_group")).distinct())
    dealt = rows.withColumn("key_group", group)
    return tuple(dealt.join(taken, "key_group", how).drop("key_group") for how in ("left_semi", "left_anti"))


def joined_to_few(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """``rows`` left-joined with ``few``, which has only some of their keys; NULL keys match each other.

    Rows that can't match stay where they are.  ``rows`` is read twice.
    """
    moving, here = dealt_by_key(rows, few, key)
    joined = moving.join(few.withColumnRenamed(key, "few_key"), F.col(key).eqNullSafe(F.col("few_key")), "left").drop("few_key")
    return here.unionByName(joined, allowMissingColumns=True)


def stored(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """The rows of ``df``, written once to the shared checkpoint folder and read back.

    Later steps then neither repeat the work nor depend on an executor that may
    be lost.  ``options`` go to the Parquet writer.
    """
    path = new_output_dir(df.sparkSession, purpose)
    df.write.parquet(path, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joined_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """``rows`` with the columns of their group, however many rows share a key.

    ``groups`` has one row per key and tells in ``size`` how many rows have it.
    Keys with over a thousandth of all rows, fewer than a thousand keys, are
    broadcast, so that their rows stay where they are.  The others meet in a
    shuffle, where none can fill a task.  Both tables are read twice, so they
    should be stored.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_common = F.col(size) * 1000 > total
    common = F.broadcast(groups.where(is_common))
    rest = rows.join(common.select(*keys), keys, "left_anti").join(groups.where(~is_common), keys)
    return rows.join(common, keys).unionByName(rest)
