"""Secrets in text: known shapes, and strings that pass tests of randomness.

Known shapes are patterns: assignments to password-like names, access keys and
long hexadecimal runs.  Beyond them, every long string that mixes letters and
digits is read as digits of the encoding that it seems to use, and tested for
uniform use of its alphabet (chi-squared), for the number of runs above and
below the middle, and for serial correlation.  Strings that the tests show to
be ordered are ruled out, with the false-discovery rate held within each
encoding and length, since short strings can show little.  What is left looks
drawn at random, as keys and tokens are.

All of it is built from SQL functions; only counts of test results, whose number
does not depend on the data, reach the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")
# A whole string of 24 or more characters with a digit and a letter.  16 are enough for capitals and digits only and for small
# hexadecimal digits only; other strings that short are mostly names and paths, which the tests cannot tell from random ones.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])"
    r"(?:(?=[^A-Za-z]*+[A-Za-z])[A-Za-z0-9+/_-]{24,}+|(?=[0-9]*+[A-Z])[A-Z0-9]{16,23}+|(?=[0-9]*+[a-f])[0-9a-f]{16,23}+)"
    r"={0,2}+(?![A-Za-z0-9+/_=-])")
ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
BINS_PER_DECADE, MOST_BINS = 8, 160
SPANS = "array<struct<start:int,kind:int,end:int>>"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def pattern_spans(text: Column, pattern: str, kind: int, keep: Callable[[Column], Column] = lambda m: F.lit(True)) -> Column:
    """Places of all matches for which ``keep`` holds, in characters.

    A match's place follows from the lengths of what lies between matches.
    """
    none = F.array().cast(SPANS)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        one = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))).cast(SPANS)
        return F.struct(end.alias("at"), F.when(keep(pair["found"]), F.concat(state["spans"], one)).otherwise(state["spans"]).alias("spans"))

    def place(gaps: Column) -> Column:
        pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.slice(gaps, 1, F.size(gaps) - 1).alias("gap"))
        start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        return F.when(F.size(gaps) == 1, none).otherwise(F.aggregate(pairs, start, add)["spans"])

    return bind(F.split(text, pattern), place)


def encoding_of(string: Column) -> Column:
    return (
        F.when(string.rlike("^[0-9a-f]+$"), "hex")
        .when(string.rlike("^[0-9A-F]+$"), "HEX")
        .when(string.rlike("^[A-Z2-7]+=*$"), "base32")
        .when(string.rlike("^[0-9a-z]+$"), "base36")
        .otherwise("base64")
    )


def randomness(string: Column, encoding: Column) -> Column:
    """Chance that a random string of this encoding looks at least as ordered."""
    plain = F.translate(F.rtrim(string, F.lit("=")), "-_", "+/")
    alphabet = F.element_at(F.create_map(*[F.lit(x) for pair in ALPHABETS.items() for x in pair]), encoding)

    def combined(s: Column) -> Column:
        n, k = F.length(s["text"]).cast("double"), F.length(s["alphabet"]).cast("double")
        digits = F.filter(F.split(s["text"], ""), lambda c: c != "")
        squares = F.aggregate(
            F.array_distinct(digits), F.lit(0.0),
            lambda total, c: total + F.pow(n - F.length(F.replace(s["text"], c, F.lit(""))), F.lit(2.0)))
        uniform = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        # Digits as numbers around zero, walked once for the runs and the correlation.
        value = lambda c: F.position(c, s["alphabet"]) - (k + 1) / 2
        names = ("last", "runs", "above", "sum", "squares", "products")
        zero = F.struct(*[F.lit(0.0).alias(x) for x in names])

        def walk(a: Column, c: Column) -> Column:
            return bind(value(c), lambda v: F.struct(
                v.alias("last"), (a["runs"] + F.when(a["last"] * v <= 0, 1.0).otherwise(0.0)).alias("runs"),
                (a["above"] + F.when(v > 0, 1.0).otherwise(0.0)).alias("above"), (a["sum"] + v).alias("sum"),
                (a["squares"] + v * v).alias("squares"), (a["products"] + a["last"] * v).alias("products")))

        def tests(w: Column) -> Column:
            below = n - w["above"]
            mean = 2 * w["above"] * below / n + 1
            runs = F.when(mean > 2, (w["runs"] - mean) / F.sqrt((mean - 1) * (mean - 2) / (n - 1))).otherwise(6.0)
            spread = w["squares"] / n - F.pow(w["sum"] / n, F.lit(2.0))
            serial = F.when(spread > 0, (w["products"] / n - F.pow(w["sum"] / n, F.lit(2.0))) / spread * F.sqrt(n)).otherwise(6.0)
            return F.pow(F.greatest(uniform, F.lit(0.0)), F.lit(2.0)) + runs * runs + serial * serial

        return bind(bind(F.aggregate(digits, zero, walk), tests), upper_tail)

    return bind(F.struct(plain.alias("text"), alphabet.alias("alphabet")), combined)


def upper_tail(x: Column) -> Column:
    """Chance that a chi-squared value of three degrees of freedom exceeds ``x``.

    The complementary error function is approximated to seven digits.
    """
    t = 1 / (1 + 0.3275911 * F.sqrt(x / 2))
    series = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return F.least(F.lit(1.0), (series + F.sqrt(x * 0.6366197723675814)) * F.exp(-x / 2))


def _band(string: Column) -> Column:
    return F.floor(F.log2(F.length(string)) * 2).cast("int")


def _bin(chance: Column) -> Column:
    """Small chances have large numbers; the last one holds all beyond it."""
    return F.least(F.floor(-F.log10(F.greatest(chance, F.lit(1e-300))) * BINS_PER_DECADE), F.lit(MOST_BINS)).cast("int")


def ordered_from(docs: DataFrame, rate: float = 0.05) -> dict[tuple[str, int], int]:
    """For each encoding and band of lengths, the bin from which strings count as ordered.

    The Benjamini-Hochberg step-up rule on binned chances: among the strings
    ruled out, about ``rate`` at most are random ones.
    """
    strings = docs.select(F.explode(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(CANDIDATE), F.lit(0))).alias("s"))
    tested = strings.select(encoding_of(F.col("s")).alias("encoding"), _band(F.col("s")).alias("band"), "s")
    counts = tested.groupBy("encoding", "band", _bin(randomness(F.col("s"), F.col("encoding"))).alias("bin")).count()
    groups: dict[tuple[str, int], dict[int, int]] = defaultdict(dict)
    for r in counts.collect():
        groups[r.encoding, r.band][r.bin] = r["count"]
    found = {}
    for group, bins in groups.items():
        total, seen, first = sum(bins.values()), 0, MOST_BINS + 1
        for b in sorted(bins, reverse=True):
            seen += bins[b]
            if 10 ** (-b / BINS_PER_DECADE) * total <= rate * seen:
                first = b
        found[group] = first
    return found


def find_secrets(docs: DataFrame, rate: float = 0.05) -> DataFrame:
    """``docs`` with ``spans``: start, kind (its place in ``KINDS``) and end of every secret.

    Whole texts are searched; a null text counts as empty.  Spans are in order
    of start, then kind, in characters, the end exclusive.  Known shapes may
    overlap each other; a random string that overlaps one of them is not
    listed again.  Repeated rows are treated alike; an empty table stays empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    limits = ordered_from(docs, rate)

    def random(string: Column) -> Column:
        def judged(encoding: Column) -> Column:
            if not limits:
                return F.lit(False)
            table = F.create_map(*[x for (e, band), b in limits.items() for x in (F.lit(f"{e}:{band}"), F.lit(b))])
            return _bin(randomness(string, encoding)) < F.element_at(table, F.concat(encoding, F.lit(":"), _band(string).cast("string")))

        return bind(encoding_of(string), judged)

    known = F.concat(
        pattern_spans(text, ASSIGN, 0, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 6),
        pattern_spans(text, ACCESS, 1),
        pattern_spans(text, HEX, 2),
    )

    def all_spans(base: Column) -> Column:
        new = F.filter(
            pattern_spans(text, CANDIDATE, 3, random),
            lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
        return F.array_sort(F.concat(base, new))

    return docs.withColumn("spans", bind(known, all_spans))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))


def redact(docs: DataFrame, mark: str = "[secret]", rate: float = 0.05) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other columns stay.

    Texts without secrets, nulls among them, are left as they are.
    """
    text = F.col("text")

    def cut(spans: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
        done = F.aggregate(spans, start, lambda a, s: F.when(s["end"] <= a["at"], a).otherwise(F.struct(
            s["end"].alias("at"),
            F.concat(a["parts"], F.array(
                F.substring(text, a["at"] + 1, F.greatest(s["start"] - a["at"], F.lit(0))),
                F.when(s["start"] >= a["at"], mark).otherwise(""))).alias("parts"))))
        return bind(done, lambda d: F.concat(F.array_join(d["parts"], ""), F.substring(text, d["at"] + 1, F.length(text))))

    # The columns stay in a struct of their own, where their names cannot clash.
    found = find_secrets(docs.select(F.struct("*").alias("row"), "text"), rate)
    clean = F.when(F.size("spans") == 0, text).otherwise(cut(F.col("spans")))
    return found.select(F.col("row").withField("text", clean).alias("row")).select("row.*")
