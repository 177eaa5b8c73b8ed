"""Repairing texts that careless spelling splits in every breakdown.

Two texts of a column are alike when they differ only in case and white space.
All alike texts take the form that most rows have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.aggregates import to_output

REPAIRED = ("tactic", "state", "campaign")

# The characters with the Unicode property White_Space.
WHITE_SPACE = r"[\t-\r \x{85}\p{Z}]+"


def cleaned(text: Column) -> Column:
    """``text`` without white space at its ends and with one blank for each inner run of it."""
    return F.trim(F.regexp_replace(text, WHITE_SPACE, " "))


def spelling_repairs(marketing: DataFrame) -> DataFrame:
    """Each stray spelling with its replacement, and the rows and money it held.

    The ad rows are first summed per spelling, so no group of alike texts is
    larger than the number of ways they are written.  Among equally frequent
    forms the first in code-point order wins.
    """
    pairs = ", ".join(f"'{c}', {c}" for c in REPAIRED)
    texts = marketing.select(F.expr(f"stack({len(REPAIRED)}, {pairs}) AS (column_name, spelling)"),
                             "spend", "attributed_revenue")
    spellings = texts.where("spelling IS NOT NULL").groupBy("column_name", "spelling").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("spend").alias("spend"),
        F.sum("attributed_revenue").alias("attributed_revenue"),
    )
    forms = spellings.withColumn("form", cleaned(F.col("spelling"))).groupBy(
        "column_name", F.lower("form").alias("likeness"), "form"
    ).agg(
        F.sum("rows").alias("form_rows"),
        F.collect_list(F.struct("spelling", "rows", "spend", "attributed_revenue")).alias("held"),
    )
    alike = forms.groupBy("column_name", "likeness").agg(
        F.min(F.struct((-F.col("form_rows")).alias("order"), "form")).getField("form").alias("replacement"),
        F.flatten(F.collect_list("held")).alias("held"),
    )
    return to_output(
        alike.select("column_name", "replacement", F.inline("held"))
        .where(F.col("spelling") != F.col("replacement"))
        .select("column_name", "spelling", "replacement", "rows", "spend", "attributed_revenue")
    )


def with_repairs(marketing: DataFrame, repairs: DataFrame) -> DataFrame:
    """The marketing rows with every stray spelling replaced.

    ``repairs`` should be a stored table: its size then decides whether it is
    broadcast or joined by a shuffle.
    """
    fixed = marketing
    for c in REPAIRED:
        of_column = repairs.where(F.col("column_name") == c).select(
            F.col("spelling").alias(c), F.col("replacement").alias("repaired")
        )
        fixed = fixed.join(of_column, c, "left").withColumn(c, F.coalesce("repaired", c)).drop("repaired")
    return fixed.select(*marketing.columns)
