"""Document quality by weak supervision.

Each rule looks at one property of a text and votes good, votes bad or
abstains.  No rule is trusted blindly: expectation-maximisation estimates from
all votes how often each rule is right, and a document is kept when the
probability that it is good, given its votes, reaches one half.  One rule's
mistake can therefore be outvoted, where a chain of filters would drop the
document.

Everything is DataFrame functions.  The texts are read once; the estimation
works on the counts of the distinct vote patterns, of which there are at most
three to the number of rules however many documents there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.tables import let, stored, words

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = "0123456789"
#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = ("the", "and", "of", "der", "die", "und", "le", "la", "et", "de", "que", "el")
WINDOW = 5


def _occurrences(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Words covered by windows of ``window`` words that occur twice or more in the text.

    Windows are compared by a 64-bit hash, the low bits of which make room for
    the window's position, so that one sort of plain numbers brings equal
    windows together.  A text of 1,000 words leaves 54 bits to tell windows
    apart, one of a million words 44.
    """

    def covered(hashes: Column) -> Column:
        last = F.size(hashes) - window
        bits = F.length(F.bin(F.size(hashes).cast("long")))
        hashed = F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.call_function("shiftleft", F.xxhash64(*[hashes[i + k] for k in range(window)]), bits).bitwiseOR(i.cast("long")),
        )
        return let(F.sort_array(hashed), lambda found: _union_length(_positions(found, bits), window))

    def _positions(found: Column, bits: Column) -> Column:
        window_hash = lambda j: F.call_function("shiftright", found[j], bits)
        position = lambda j: found[j] - F.call_function("shiftleft", window_hash(j), bits)
        again = F.filter(
            F.sequence(F.lit(1), F.greatest(F.size(found) - 1, F.lit(1))),
            lambda j: (j < F.size(found)) & (window_hash(F.least(j, F.size(found) - 1)) == window_hash(j - 1)),
        )
        return let(
            again,
            lambda js: F.sort_array(
                F.array_distinct(F.concat(F.transform(js, position), F.transform(js, lambda j: position(j - 1))))
            ),
        )

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    return F.when(F.size(tokens) > window, let(hashes, covered)).otherwise(F.lit(0).cast("long"))


def _union_length(starts: Column, window: int) -> Column:
    """Length of the union of ``[start, start + window)`` over ascending starts."""
    state = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(
        starts,
        state,
        lambda s, start: F.struct(
            (start + window).alias("end"),
            (s["total"] + start + window - F.greatest(start, s["end"])).alias("total"),
        ),
        lambda s: s["total"],
    )


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the counts that the rules look at; a NULL text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(F.col(id_col), text.alias("text"), words(text).alias("words"))
    return split.select(
        id_col,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        _occurrences(F.col("text"), SYMBOLS).alias("n_symbols"),
        _occurrences(F.col("text"), CAPITALS).alias("n_capitals"),
        _occurrences(F.col("text"), DIGITS).alias("n_digits"),
        _occurrences(F.col("text"), "!").alias("n_exclamations"),
        let(
            F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0),
            lambda lines: F.struct(
                F.size(lines).cast("long").alias("n_lines"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            ),
        ).alias("lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.arrays_overlap(F.col("words"), F.lit(list(FUNCTION_WORDS))).alias("has_function_word"),
    ).select("*", "lines.*").drop("lines")


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0).cast("tinyint")


def rule_votes() -> dict[str, Column]:
    """Each rule's vote on a row of ``text_measures``: 1 good, -1 bad, 0 abstains."""
    per_word = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    per_char = lambda c: F.col(c) / F.greatest("word_chars", F.lit(1))
    return {
        "symbols": _vote(per_word("n_symbols") < 0.05, per_word("n_symbols") > 0.15),
        "capitals": _vote(per_char("n_capitals") < 0.15, per_char("n_capitals") > 0.35),
        "exclamations": _vote(per_word("n_exclamations") < 0.05, per_word("n_exclamations") > 0.2),
        "digits": _vote(per_char("n_digits") < 0.05, per_char("n_digits") > 0.25),
        "word_length": _vote(
            per_word("word_chars").between(3, 10), (per_word("word_chars") < 2) | (per_word("word_chars") > 15)
        ),
        "repeated_words": _vote(per_word("n_repeat_words") < 0.05, per_word("n_repeat_words") > 0.15),
        "repeated_lines": _vote(
            (F.col("n_lines") > 1) & (F.col("n_dup_lines") == 0), F.col("n_dup_lines") > 0.3 * F.col("n_lines")
        ),
        "function_words": _vote(F.col("has_function_word"), ~F.col("has_function_word") & (F.col("n_words") > 50)),
    }


def _one_way_per_rule(n_rules: int) -> Column:
    """Where the estimation starts: one kind of good document, and one kind of bad document per rule.

    A good document gets good votes from 19 rules in 20.  A document that is bad
    in the way a rule looks for gets that rule's bad vote four times in five; the
    other rules see a fault in one such document in five.
    """
    good = [[0.95] * n_rules] + [[0.2 if i == j else 0.8 for j in range(n_rules)] for i in range(n_rules)]
    prior = [0.8] + [0.2 / n_rules] * n_rules
    return F.struct(F.lit(prior).alias("prior"), F.array(*[F.lit(row) for row in good]).alias("good"))


def _kinds(votes: Column, model: Column) -> Column:
    """Probability of each kind of document (the first is the good one), given its votes.

    An abstention says nothing about the kind.
    """

    def likelihood(kind: Column) -> Column:
        seen = F.zip_with(votes, model["good"][kind], lambda v, g: F.when(v > 0, g).when(v < 0, 1 - g).otherwise(1.0))
        return F.aggregate(seen, model["prior"][kind], lambda product, p: product * p)

    weights = F.transform(F.sequence(F.lit(0), F.size(model["prior"]) - 1), likelihood)
    return let(weights, lambda w: let(_sum(w), lambda total: F.transform(w, lambda x: x / total)))


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda total, x: total + x)


def rule_accuracies(judged: DataFrame, n_rules: int, rounds: int = 40) -> DataFrame:
    """How often each rule votes good on each kind of document: one row, ``prior`` and ``good``.

    Documents are good, or bad in one of as many ways as there are rules, since
    a page of noise and a shouted page share no fault.  Expectation-maximisation
    runs over the counts of the vote patterns: from the current accuracies, the
    probability of each kind for each pattern; from those, new accuracies.  A
    rule keeps catching at least half of the documents that are bad in its own
    way, so that no such kind turns into a second kind of good document.
    """

    def improved(model: Column, patterns: Column) -> Column:
        weighted = F.transform(
            patterns,
            lambda p: F.struct(p["votes"].alias("votes"), F.transform(_kinds(p["votes"], model), lambda x: x * p["n"]).alias("kinds")),
        )

        def accuracy(seen: Column, kind: Column, rule: Column) -> Column:
            share = F.aggregate(
                seen,
                F.struct(F.lit(0.95).alias("good"), F.lit(1.0).alias("all")),
                lambda s, p: F.struct(
                    (s["good"] + F.when(p["votes"][rule] > 0, p["kinds"][kind]).otherwise(0.0)).alias("good"),
                    (s["all"] + F.when(p["votes"][rule] != 0, p["kinds"][kind]).otherwise(0.0)).alias("all"),
                ),
                lambda s: s["good"] / s["all"],
            )
            return F.when(kind == rule + 1, F.least(share, F.lit(0.5))).otherwise(share)

        def from_seen(seen: Column) -> Column:
            kinds, rules = F.sequence(F.lit(0), F.lit(n_rules)), F.sequence(F.lit(0), F.lit(n_rules - 1))
            sizes = F.transform(kinds, lambda k: F.aggregate(seen, F.lit(0.1), lambda total, p: total + p["kinds"][k]))
            return F.struct(
                let(sizes, lambda s: let(_sum(s), lambda n: F.transform(s, lambda x: x / n))).alias("prior"),
                F.transform(kinds, lambda k: F.transform(rules, lambda r: accuracy(seen, k, r))).alias("good"),
            )

        return let(weighted, from_seen)

    patterns = judged.groupBy("votes").agg(F.count("*").alias("n"))
    return patterns.agg(F.collect_list(F.struct("votes", "n")).alias("patterns")).select(
        F.aggregate(
            F.sequence(F.lit(1), F.lit(rounds)),
            _one_way_per_rule(n_rules),
            lambda model, _: improved(model, F.col("patterns")),
        ).alias("model")
    )


def quality_by_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 10,
    max_repeated_share: float = 0.2,
    min_probability: float = 0.5,
) -> DataFrame:
    """Judge every document by the weighted votes of the quality rules.

    Returns one row per input row: the document's id, its measures, each rule's
    vote, ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeated_share`` of them in repeated five-word windows),
    ``probability`` (that it is good) and ``kept``.

    A NULL or empty text has no words and fails the base check; rows that
    repeat are judged alike, each on its own row; a NULL id stays NULL; an
    empty table gives an empty result.  Other columns are ignored.
    """
    votes = rule_votes()
    measured = stored(text_measures(docs, id_col, text_col), "text-measures").withColumns(votes)
    measured = measured.withColumn("votes", F.array(*votes))
    base_failed = (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") > F.lit(max_repeated_share) * F.col("n_words")
    )
    model = rule_accuracies(measured, len(votes))
    return (
        measured.crossJoin(F.broadcast(model))
        .withColumn("base_failed", base_failed)
        .withColumn("probability", F.try_element_at(_kinds(F.col("votes"), F.col("model")), F.lit(1)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= min_probability))
        .drop("votes", "model")
    )
