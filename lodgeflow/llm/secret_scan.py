"""Secrets in texts: known forms, and strings that pass tests of randomness.

Three known forms are found by pattern: assignments to names such as
``password``, access key ids, and long hexadecimal strings.  Other long strings
with a digit are tested.  From its characters a string's encoding is inferred
(hexadecimal, lower-case or upper-case letters and digits, or base 64).  Under
that encoding's alphabet a chi-squared test of uniform use, a runs test and a
serial-correlation test must all accept it as random.

Ordinary identifiers can pass such tests when they are short.  They seldom
change between capitals, small letters and digits, though.  The number of
changes gives each string a score against that null hypothesis, and the
Benjamini-Hochberg procedure sets the score needed in each length class from all
strings of the corpus, so that few findings are false at any length.

Everything is built-in SQL functions.  A null text is an empty one.  Positions
count code points; ends are exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# What the known forms look like, in the order in which they are reported.
KNOWN_FORMS = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
KINDS = [*KNOWN_FORMS, "random"]
SHORTEST_VALUE = 8
# A whole run of encoding characters that has a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}={0,2}"
HEX, LOWER, UPPER, BASE64 = (
    "0123456789abcdef", "0123456789abcdefghijklmnopqrstuvwxyz", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_")
FALSE_FINDINGS = 0.01
HIGHEST_Z = 2.9  # the two-sided 1 % point, shared by three tests
SWITCH_RATE = 0.15  # how often ordinary identifiers change between kinds of characters
_SPAN = "array<struct<start:int,kind:int,end:int,found:string>>"
MASK = "[SECRET]"


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """All leftmost matches of a pattern with their positions."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    placed = F.aggregate(
        F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda f, g: F.struct(f.alias("f"), F.length(g).alias("g"))),
        F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans")),
        lambda s, m: F.struct(
            (s["at"] + m["g"] + F.length(m["f"])).alias("at"),
            F.concat(s["spans"], F.array(F.struct(
                (s["at"] + m["g"]).alias("start"), F.lit(kind).alias("kind"),
                (s["at"] + m["g"] + F.length(m["f"])).alias("end"), m["f"].alias("found")))).alias("spans")))
    return F.when(text.rlike(pattern), placed["spans"]).otherwise(F.array().cast(_SPAN))


def known_secrets(text: Column) -> Column:
    """Spans of the known forms, by start."""
    assigned = F.filter(
        _matches(text, KNOWN_FORMS["assign"], 0),
        lambda m: F.length(F.regexp_extract(m["found"], KNOWN_FORMS["assign"], 2)) >= SHORTEST_VALUE)
    return F.array_sort(F.concat(assigned, _matches(text, KNOWN_FORMS["access"], 1), _matches(text, KNOWN_FORMS["hex"], 2)))


def _randomness(string: Column) -> Column:
    """The largest deviation from randomness of three tests, in standard deviations."""
    encoding = (F.when(string.rlike("^[0-9a-f]+$"), HEX).when(string.rlike("^[0-9a-z]+$"), LOWER)
                .when(string.rlike("^[0-9A-Z]+$"), UPPER).otherwise(BASE64))
    plain = F.regexp_replace(string, "=+$", "")
    size, n = F.length(encoding).cast("double"), F.length(plain).cast("double")
    chars = F.filter(F.split(plain, ""), lambda c: c != "")
    squares = F.aggregate(F.array_distinct(chars), F.lit(0.0),
                          lambda s, c: s + F.pow(n - F.length(F.replace(plain, c, F.lit(""))), F.lit(2)))
    chi = squares * size / n - n
    spread = F.lit(2.0) / (F.lit(9.0) * (size - 1))
    # The cube root of a chi-squared value is nearly normal.
    uniform = (F.cbrt(F.greatest(chi, F.lit(0.0)) / (size - 1)) - (F.lit(1.0) - spread)) / F.sqrt(spread)
    places = F.transform(chars, lambda c: F.instr(encoding, c).cast("double"))
    upper = F.transform(places, lambda p: (p > size / 2).cast("int"))
    high = F.aggregate(upper, F.lit(0), lambda s, x: s + x).cast("double")
    later = F.slice(upper, F.lit(2), F.size(upper))
    runs = F.aggregate(F.zip_with(F.slice(upper, F.lit(1), F.size(later)), later, lambda a, b: (a != b).cast("int")),
                       F.lit(1), lambda s, x: s + x).cast("double")
    expected = F.lit(2.0) * high * (n - high) / n + 1
    changes = (runs - expected) / F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.05)))
    mean = F.aggregate(places, F.lit(0.0), lambda s, x: s + x) / n
    centred = F.transform(places, lambda x: x - mean)
    next_one = F.slice(centred, F.lit(2), F.size(centred))
    product = F.aggregate(F.zip_with(F.slice(centred, F.lit(1), F.size(next_one)), next_one, lambda a, b: a * b),
                          F.lit(0.0), lambda s, x: s + x)
    serial = product / F.greatest(F.aggregate(centred, F.lit(0.0), lambda s, x: s + x * x), F.lit(1e-9)) * F.sqrt(n)
    return F.greatest(uniform, F.abs(changes), F.abs(serial))


def _switch_score(string: Column) -> Column:
    """How far the changes between kinds of characters exceed those of identifiers."""
    edges = F.size(F.split(string, "(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])", -1)) - 1
    n = (F.length(string) - 1).cast("double")
    return (edges - n * SWITCH_RATE) / F.sqrt(n * SWITCH_RATE * (1 - SWITCH_RATE))


def _length_class(string: Column) -> Column:
    return F.least(F.floor(F.log2(F.length(string).cast("double")) * 2).cast("int"), F.lit(20))


def _candidates(text: Column) -> Column:
    """Untested strings with their length class and score in tenths."""
    return F.transform(_matches(text, CANDIDATE, 3), lambda m: F.struct(
        m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end"), m["found"].alias("found"),
        _length_class(m["found"]).alias("length_class"),
        F.floor(F.greatest(F.lit(-9.9), F.least(F.lit(30.0), _switch_score(m["found"]))) * 10).cast("int").alias("score")))


def needed_scores(documents: DataFrame, false_findings: float = FALSE_FINDINGS) -> dict[int, int]:
    """The lowest score, in tenths, that keeps false findings rare in each length class.

    The driver gets counts of all strings by length class and score: at most a
    few thousand rows for any corpus.
    """
    rows = (documents.select(F.explode_outer(_candidates(F.coalesce("text", F.lit("")))).alias("c"))
            .filter("c is not null")
            .groupBy("c.length_class", "c.score").count().collect())
    needed = {}
    for length_class in {r[0] for r in rows}:
        counts = {r[1]: r[2] for r in rows if r[0] == length_class}
        total, above = sum(counts.values()), 0
        for score in sorted(counts, reverse=True):
            above += counts[score]
            chance = 0.5 * math.erfc(score / 10 / math.sqrt(2))
            if total * chance <= false_findings * above:
                needed[length_class] = score
    return needed


def find_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with ``known_spans`` and ``secret_spans``: start, kind, end and string of each."""
    needed = needed_scores(documents)
    bars = F.create_map(*[F.lit(x) for pair in needed.items() for x in pair]) if needed else None
    text = F.coalesce("text", F.lit(""))
    found = documents.withColumn("known_spans", known_secrets(text))
    if bars is None:
        return found.withColumn("secret_spans", F.col("known_spans"))
    passed = F.filter(_candidates(text), lambda m: (m["score"] >= F.coalesce(F.element_at(bars, m["length_class"]), F.lit(1 << 30)))
                      & (_randomness(m["found"]) <= HIGHEST_Z)
                      & ~F.exists("known_spans", lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])))
    plain = F.transform(passed, lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"),
                                                   m["end"].alias("end"), m["found"].alias("found")))
    return found.withColumn("secret_spans", F.array_sort(F.concat("known_spans", plain)))


def mask_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by a mask, and ``n_chars`` to match."""
    def hide(state: Column, span: Column) -> Column:
        # Spans come last first; one that overlaps the masked part grows it.
        overlaps = span["end"] > state["start"]
        end = F.when(overlaps, F.greatest(span["end"], state["end"])).otherwise(span["end"])
        rest = F.when(overlaps, state["start"] + len(MASK) + end - state["end"]).otherwise(end)
        return F.struct(
            F.concat(F.substring(state["text"], F.lit(1), span["start"]), F.lit(MASK),
                     F.substring(state["text"], rest + 1, F.length(state["text"]))).alias("text"),
            span["start"].alias("start"), end.alias("end"))

    nothing = F.struct(F.col("text").alias("text"), F.lit(1 << 30).alias("start"), F.lit(1 << 30).alias("end"))
    masked = F.aggregate(F.reverse("secret_spans"), nothing, hide)["text"]
    out = find_secrets(documents).withColumn("text", F.when(F.size("secret_spans") > 0, masked).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return out.select(documents.columns)


def _listed(spans: str) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", F.element_at(names, m["kind"] + 1), m["start"], m["end"])), ",")


def _count(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda m: m["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: counts of the known forms, and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    counts = [_count("known_spans", k).alias(f"n_{name}") for k, name in enumerate(KNOWN_FORMS)]
    return found.select("doc_id", *counts, F.sha2(_listed("known_spans").cast("binary"), 256).alias("base_sha256"),
                        _listed("secret_spans").alias("spans"))
