"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two random places into a prefix, a middle and a suffix, and
the middle moves to the end, behind marks that say which part is which.  Cuts
fall between units (a word with the white space before it), and a text has
millions of them, so each text gets a skip list: its express lanes leap over
runs of units and carry how many units and how many characters each leap spans.
Going down the lanes, the leaps add up to the place of any cut.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Links of one lane that a link of the lane above leaps over.
LEAP = 16
#: Characters of a text that are looked at together.
AT_ONCE = 1 << 20


def unit_ends(text: str) -> np.ndarray:
    """Where each unit ends, in characters: after every word, and after white space at the end of the text."""
    ends = [np.empty(0, np.int64)]
    for start in range(0, len(text), AT_ONCE):
        part = text[start : start + AT_ONCE + 1]
        if start + AT_ONCE >= len(text):
            part += " "
        signs = np.frombuffer(part.encode("utf-32-le"), np.uint32)
        blank = (signs == 32) | ((signs >= 9) & (signs <= 13))
        ends.append(np.flatnonzero(~blank[:-1] & blank[1:]) + start + 1)
    found = np.concatenate(ends)
    return np.append(found, len(text)) if len(text) > (found[-1] if len(found) else 0) else found


class SkipList:
    """Finds the place of any unit of a text from the widths of the links that lead there."""

    def __init__(self, text: str):
        lengths = np.diff(unit_ends(text), prepend=0)
        self.lanes = [(np.ones(len(lengths), np.int64), lengths)]
        while len(self.lanes[-1][0]) > LEAP:
            units, characters = self.lanes[-1]
            starts = np.arange(0, len(units), LEAP)
            self.lanes.append((np.add.reduceat(units, starts), np.add.reduceat(characters, starts)))

    def __len__(self) -> int:
        return len(self.lanes[0][0])

    def characters_before(self, rank: int) -> int:
        """Characters in the first ``rank`` units."""
        link = units_passed = characters_passed = 0
        for units, characters in reversed(self.lanes):
            link *= LEAP
            while link < len(units) and units_passed + units[link] <= rank:
                units_passed += int(units[link])
                characters_passed += int(characters[link])
                link += 1
        return characters_passed


@F.pandas_udf(StructType().add("n", LongType()).add("prefix_chars", LongType()).add("middle_chars", LongType()))
def _cuts(texts: pd.Series, draws1: pd.Series, draws2: pd.Series) -> pd.DataFrame:
    """The number of units, and the lengths of prefix and middle that two random numbers ask for."""
    found = []
    for text, *draws in zip(texts, draws1, draws2, strict=True):
        places = SkipList(text)
        first, second = (places.characters_before(rank) for rank in sorted(d % (len(places) + 1) for d in draws))
        found.append((len(places), first, second - first))
    return pd.DataFrame(found, columns=["n", "prefix_chars", "middle_chars"])


def _draw(id_col: str, seed: int, nth: int) -> Column:
    """The nth of eight numbers below 2 to the 32 that belong to an id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * nth + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame,
    rearranged_percent: int = 50,
    suffix_first_percent: int = 80,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every text as a model should see it.

    Returns one row per input row: the id, ``n`` (units in the text), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``.  Forms are ``psm``
    (prefix, suffix, middle), ``spm`` (suffix, prefix, middle), of which
    ``suffix_first_percent`` of the rearranged texts are, and ``plain`` for a
    text that stays as it is and has no lengths.  The id and ``seed`` decide
    everything, so reruns agree.

    A NULL text counts as empty.  Empty texts and texts that hold one of the
    marks stay plain.  Rows that repeat an id draw the same numbers, as do all
    rows with a NULL id.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (_draw(id_col, seed, 2) % 100 >= rearranged_percent)
    order = F.when(_draw(id_col, seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = docs.select(
        F.col(id_col).alias("id"),
        text.alias("text"),
        F.when(plain, "plain").otherwise(order).alias("form"),
        _cuts(text, _draw(id_col, seed, 0), _draw(id_col, seed, 1)).alias("cut"),
    )
    start, middle = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), start))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", start + middle + 1, F.length("text")))
    parts = F.when(F.col("form") == "psm", F.concat(prefix, suffix)).otherwise(F.concat(suffix, prefix))
    output = F.concat(parts, F.lit(MIDDLE), F.substring("text", start + 1, middle))
    is_plain = F.col("form") == "plain"
    return cut.select(
        F.col("id").alias(id_col),
        "cut.n",
        "form",
        F.when(~is_plain, F.col("cut.prefix_chars")).alias("prefix_chars"),
        F.when(~is_plain, F.col("cut.middle_chars")).alias("middle_chars"),
        F.when(is_plain, F.col("text")).otherwise(output).alias("output"),
    )


def original_text(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made an output, from its marks alone."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    part = lambda i: F.get(parts, F.lit(i))
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(part(1), part(3), part(2)))
        .otherwise(F.concat(part(2), part(3), part(1)))
    )
