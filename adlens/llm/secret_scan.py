"""Find credentials in texts: wide patterns propose, a random forest removes the false positives.

Anything long and unbroken may be a key: so may a product number, a checksum
or a word.  The forest tells them apart by how long a candidate is, how often
it changes between letters and digits, how much of it frequent words cover,
whether it lies in a path, and by the words around it.

It learns from labelled findings.  Reviewed ones can be given; by default, the
documents supply them, through the candidates whose nature is plain from their
form, like a key with a vendor's prefix or an ordinary word.  Everything is
DataFrame functions, and no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.tables import joined_to_few, let, stored, words

CREDENTIAL_NAMES = "(?i)passw|pwd|secret|token|api_?-?key|credential|auth|bearer"
#: What a key is made of: any signs after the name of a credential, fewer after other names, fewest on its own.
VALUE = (
    r"""(?<=(?i:passw[a-z_]{0,9}|pwd|secret|token)["']?[=:]["']?)[^\s"',;&<>]{7,}[^\s"',;&<>.)]"""
    r"""|(?:(?<=[=:])|(?<=[=:]["']))[A-Za-z0-9+/_.~-]{8,}={0,2}|[A-Za-z0-9+/_-]{16,}={0,2}"""
)
#: What precedes a value's own name in a query string, JSON or a connection string.
OTHER_FIELDS = "^.*[?&,;](?=.*[=:][^=])"
#: Forms that vendors give their keys.
KEY_FORMS = (
    "AKIA[0-9A-Z]{16}",
    "gh[pousr]_[A-Za-z0-9]{36,}",
    "xox[abprs]-[A-Za-z0-9-]{10,}",
    "sk_live_[A-Za-z0-9]{16,}",
    "AIza[A-Za-z0-9_-]{35}",
)
HARMLESS_NAMES = r"(?i)\b(sha-?[0-9]+|md5|checksum|digest|commit|revision|uuid|hash|serial|isbn|order)\b"
UUID_FORM = "(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
REDACTED = "[REDACTED]"
FEATURES = (
    "length",
    "digits",
    "capitals",
    "signs",
    "distinct",
    "transitions",
    "covered",
    "in_path",
    "credential_name",
    "harmless_name",
)


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Everything in the texts that might be a key.

    Rows (id, ``at``, ``value``, ``word``, ``before``, ``after``): the place of
    the word that holds the value, the value with its own name in that word,
    the two words before the word and the one after.  A word like a query string
    or JSON without blanks can hold many values, each with its name.  The name of
    a credential may also stand before a blank, as in ``password: ...``.
    """

    def found(tokens: Column) -> Column:
        word = lambda i: F.coalesce(F.get(tokens, i), F.lit(""))
        name = lambda i: F.when(F.length(word(i - 1)) == 1, F.concat(word(i - 2), word(i - 1))).otherwise(word(i - 1))
        is_named = lambda i: F.substring(word(i - 1), -1, 1).isin("=", ":") & name(i).rlike(CREDENTIAL_NAMES)

        def may_hold(w: Column, i: Column) -> Column:
            has_sign = (F.instr(w, "=") > 0) | (F.instr(w, ":") > 0)
            return (F.length(w) >= 16) | ((F.length(w) >= 8) & (has_sign | is_named(i)))

        places = F.filter(F.transform(tokens, lambda w, i: F.when(may_hold(w, i), i)), lambda i: i.isNotNull())
        return F.transform(
            places,
            lambda i: F.struct(
                i.alias("at"),
                F.when(is_named(i), F.concat(name(i), word(i))).otherwise(word(i)).alias("word"),
                F.concat_ws(" ", word(i - 2), word(i - 1)).alias("before"),
                word(i + 1).alias("after"),
            ),
        )

    each = docs.select(F.col(id_col).alias("id"), F.explode(let(words(F.col(text_col)), found)).alias("found"))
    values = F.regexp_extract_all("word", F.lit(VALUE), F.lit(0))
    up_to_values = F.split(F.regexp_replace("word", VALUE, "$0\n"), "\n")
    held = each.select("id", "found.*").withColumns({"values": values, "parts": up_to_values})
    one = held.select("id", "at", "before", "after", "parts", F.posexplode("values").alias("nth", "value"))
    own_part = F.regexp_replace(F.get("parts", F.col("nth")), OTHER_FIELDS, "")
    return one.select("id", "at", own_part.alias("word"), "before", "after", "value")


def frequent_words(docs: DataFrame, text_col: str = "text", count: int = 500) -> list[str]:
    """About the ``count`` most frequent words of four letters and more, counted over all documents by a sketch."""
    plain = F.explode(F.filter(words(F.lower(text_col)), lambda w: F.length(w).between(4, 12))).alias("word")
    top = docs.select(plain).agg(F.expr(f"approx_top_k(word, {count}, {20 * count})").alias("top")).first()["top"]
    return sorted(r["item"] for r in top or [] if r["item"].isalpha())


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add what the forest looks at to rows of (value, word, before, after)."""
    value, size = F.col("value"), F.length("value")
    share = lambda kept: F.length(F.regexp_replace(value, f"[^{kept}]", "")) / size
    changes = "(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])"
    known = "(?i)" + "|".join(dictionary)
    without_known = F.regexp_replace(value, known, "") if dictionary else value
    near = F.concat_ws(" ", "before", F.call_function("substring_index", F.col("word"), value, F.lit(1)))
    flag = lambda condition: condition.cast("double")
    return found.withColumns(
        {
            "length": size.cast("double"),
            "digits": share("0-9"),
            "capitals": share("A-Z"),
            "signs": share("+/_.~=-"),
            "distinct": F.size(F.array_distinct(F.split(value, ""))) / size,
            "transitions": F.regexp_count(value, F.lit(changes)) / size,
            "covered": 1 - F.length(without_known) / size,
            "in_path": flag(F.col("word").rlike("://|/[^/]+/|\\\\")),
            "credential_name": flag(near.rlike(CREDENTIAL_NAMES)),
            "harmless_name": flag(near.rlike(HARMLESS_NAMES)),
        }
    )


def known_nature() -> Column:
    """1 for candidates that are keys by their form, 0 for those that are plainly not, NULL for the rest."""
    value = F.col("value")
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    vendor = reduce(or_, (value.rlike(f"^{form}$") for form in KEY_FORMS))
    word_like = value.rlike("^([A-Z]?[a-z]+|[A-Z]+)([-_/]([A-Z]?[a-z]+|[A-Z]+))*$")
    harmless = word_like | value.rlike(f"^{UUID_FORM}$") | (F.col("harmless_name") == 1) | ~value.rlike("[A-Za-z]")
    named = (F.col("credential_name") == 1) & mixed & (F.col("in_path") == 0)
    return F.when(vendor, 1).when(harmless, 0).when(named, 1).cast("double")


def judged(found: DataFrame, labelled: DataFrame, trees: int = 20, max_labelled: int = 10_000) -> DataFrame:
    """Add to candidates with features the ``probability`` that they are keys.

    The forest learns from rows with the same features and a ``label``, at most
    ``max_labelled`` of each kind.  If only one kind is there to learn from, a
    candidate gets its own label's probability, or one half without a label.
    """
    sample = lambda kind: labelled.where(F.col("label") == kind).orderBy(F.xxhash64(*FEATURES), *FEATURES).limit(max_labelled)
    examples = stored(sample(0).unionByName(sample(1)).select("label", *FEATURES), "labelled-findings")
    if examples.select("label").distinct().count() < 2:
        return found.withColumn("probability", F.coalesce(known_nature(), F.lit(0.5)))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=7, featuresCol="features", labelCol="label")
    model = forest.fit(vectors.transform(examples))
    scored = model.transform(vectors.transform(found))
    return scored.withColumn("probability", vector_to_array("probability")[1]).drop("features", "rawPrediction", "prediction")


def find_secrets(
    docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every candidate in the documents and the ``probability`` that it is a credential.

    ``labelled`` are reviewed findings: rows (value, word, before, after,
    label).  Returns one row per candidate: the id, ``at`` (the word's place),
    ``value``, ``before``, ``after``, ``probability`` and ``secret`` (whether
    that is one half or more).

    A NULL or empty text holds nothing.  A value that occurs more than once, or
    in rows that repeat, is found each time.  An empty table gives an empty
    result.
    """
    dictionary = frequent_words(docs, text_col)
    found = stored(with_features(candidates(docs, id_col, text_col), dictionary), "secret-candidates")
    learnt = found.withColumn("label", known_nature()) if labelled is None else with_features(labelled, dictionary)
    scored = judged(found, learnt.withColumn("label", F.col("label").cast("double")))
    return scored.select(
        F.col("id").alias(id_col), "at", "value", "before", "after", "probability", (F.col("probability") >= 0.5).alias("secret")
    )


def without_secrets(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with every secret of ``find_secrets`` replaced by a mark; all columns and rows stay.

    Where one secret lies within another, the longer goes first.
    """
    one = F.struct(F.length("value").alias("size"), "value")
    values = found.where("secret").groupBy(F.col(id_col).alias("own_id")).agg(F.sort_array(F.collect_set(one), False).alias("values"))
    rows = docs.select(F.struct("*").alias("document"), F.col(id_col).alias("own_id"))
    text = F.aggregate(
        F.coalesce("values", F.array().cast("array<struct<size:int,value:string>>")),
        F.col("document")[text_col],
        lambda text, found: F.replace(text, found["value"], F.lit(REDACTED)),
    )
    marked = joined_to_few(rows, values, "own_id")
    return marked.select(*[text.alias(c) if c == text_col else F.col("document")[c].alias(c) for c in docs.columns])
