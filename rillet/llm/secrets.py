"""Finding credentials in texts.

Three patterns find assigned passwords and tokens, access key ids and long
hexadecimal strings.  A battery of randomness tests finds further strings that
no pattern knows: every long run of base-64 characters is taken as hexadecimal,
base-32 or base-64 text, whichever fits first, and tested for an even use of
its alphabet (chi-squared), for the number of runs above and below its middle,
and for correlation between neighbours.  Fisher's method combines the three.

Ordinary words fail such tests, credentials pass them.  Which strings count as
failing is decided over the whole table: within each band of lengths, as many
are rejected as keep the expected share of wrongly rejected random strings
under ``fdr`` (Benjamini and Hochberg, on a grid of p-values).  Long strings
fail at weaker patterns than short ones, so each band has its own limit.

Spans count code points from 0; their end is exclusive.  A null text is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.mixing import let, written
from rillet.sources.tables import read_table

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")

#: An encoding's pattern and its alphabet, cut into cells for the test of even use.
ENCODINGS = (
    (r"^(?:[0-9a-f]+|[0-9A-F]+)$", ("01", "23", "45", "67", "89", "ab", "cd", "ef")),
    (r"^[A-Z2-7]+=*$", ("ABCD", "EFGH", "IJKL", "MNOP", "QRST", "UVWX", "YZ23", "4567")),
    (r"", ("ABCDEFGHIJKLM", "NOPQRSTUVWXYZ", "abcdefghijklm", "nopqrstuvwxyz", "0123456789+/")),
)
BANDS = (20, 28, 40, 64, 128)  # the least length of each band
GRID = 20  # steps of the p-values for each power of ten
LEAST = 1e-30  # p-values below count as this


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """The leftmost matches, none overlapping: an array of ``start``, ``end``
    and the characters in ``group``."""
    def walk(m: Column) -> Column:
        step = F.aggregate(
            F.sequence(F.lit(0), F.size(m["whole"]) - 1),
            F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("spans")),
            lambda a, i: let(a["at"] + F.char_length(F.get(m["between"], i)), lambda start: let(
                start + F.char_length(F.get(m["whole"], i)), lambda end: F.struct(
                    end.alias("at"), F.array_append(a["spans"], F.struct(
                        start.alias("start"), end.alias("end"), F.get(m["part"], i).alias("found"))).alias("spans")))),
            lambda a: a["spans"])
        return F.when(F.size(m["whole"]) > 0, step).otherwise(F.array().cast("array<struct<start:int,end:int,found:string>>"))

    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(F.struct(whole.alias("whole"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"),
                        F.split(text, pattern, -1).alias("between")), walk)


def where_any(condition: Column, found: Column) -> Column:
    """``found`` where the quick ``condition`` holds, else no matches."""
    return F.when(condition, found).otherwise(F.array().cast("array<struct<start:int,end:int,found:string>>"))


def base_spans(text: Column) -> Column:
    """The spans of the three patterns, with their ``kind`` as a number."""
    lower = F.lower(text)
    named = F.lit(False)
    for word in ("password", "passwd", "secret", "token", "apikey", "api_key"):
        named = named | F.contains(lower, F.lit(word))
    assigned = F.filter(where_any(named, matches(text, ASSIGN, 2)), lambda m: F.char_length(m["found"]) >= 6)
    found = (assigned, where_any(F.contains(text, F.lit("AKIA")), matches(text, ACCESS)),
             where_any(text.rlike(HEX), matches(text, HEX)))
    return F.concat(*[of_kind(m, k) for k, m in enumerate(found)])


def of_kind(found: Column, kind: int) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def number_of(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def two_sided(z: Column) -> Column:
    """The chance of a normal deviate at least as far out as ``z``."""
    x = F.abs(z) / 2 ** 0.5
    t = 1 / (1 + 0.3275911 * x)
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return poly * F.exp(-x * x)


def randomness(token: Column) -> Column:
    """The p-value of ``token`` as a random string of its encoding."""
    def count(text: Column, what: str) -> Column:
        return (F.char_length(text) - F.char_length(F.replace(text, F.lit(what), F.lit("")))) / len(what)

    def tests(token: Column, cells: tuple[str, ...]) -> Column:
        """The deviations of the three tests, each a standard normal one."""
        symbols = "".join(cells)
        half, free = len(symbols) // 2, len(cells) - 1

        def evenness(n: Column) -> Column:
            parts = F.array(*[F.struct((n - F.char_length(F.translate(token, cell, ""))).alias("seen"),
                                       (n * (len(cell) / len(symbols))).alias("due")) for cell in cells])
            chi2 = F.aggregate(parts, F.lit(0.0), lambda a, x: a + (x["seen"] - x["due"]) * (x["seen"] - x["due"]) / x["due"])
            return (F.pow(chi2 / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / (2 / (9 * free)) ** 0.5

        def runs(sides: Column) -> Column:
            n = F.char_length(sides)
            turns = count(sides, "LH") + count(sides, "HL") + 1
            return let(1 + 2 * count(sides, "L") * count(sides, "H") / n, lambda due: (turns - due) / F.sqrt(
                F.greatest((due - 1) * (due - 2) / (n - 1), F.lit(0.05))))

        def serial(values: Column) -> Column:
            n = F.size(values)
            mean = F.aggregate(values, F.lit(0.0), lambda a, x: a + x) / n
            return let(let(mean, lambda m: F.transform(values, lambda x: x - m)), lambda d: F.sqrt(n) * (1 / n + F.aggregate(
                F.zip_with(F.slice(d, 1, n - 1), F.slice(d, 2, n - 1), lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x)
                / F.greatest(F.aggregate(d, F.lit(0.0), lambda a, x: a + x * x), F.lit(1e-9))))

        return F.struct(
            let(F.char_length(token).cast("double"), evenness).alias("even"),
            let(F.translate(token, symbols, "L" * half + "H" * (len(symbols) - half)), runs).alias("runs"),
            let(F.transform(F.split(token, ""), lambda c: F.instr(F.lit(symbols), c).cast("double")), serial).alias("serial"))

    def combined(z: Column) -> Column:
        even = let(two_sided(z["even"]) / 2, lambda p: F.when(z["even"] > 0, p).otherwise(1 - p))
        logs = F.transform(F.array(even, two_sided(z["runs"]), two_sided(z["serial"])), lambda p: -F.ln(F.greatest(p, F.lit(LEAST))))
        return let(F.aggregate(logs, F.lit(0.0), lambda a, x: a + x),
                   lambda x: F.greatest(F.exp(-x) * (1 + x + x * x / 2), F.lit(LEAST)))

    plain = F.translate(token, "-_=", "+/")
    (hex_pattern, hex_cells), (b32_pattern, b32_cells), (_, b64_cells) = ENCODINGS
    return let(F.when(token.rlike(hex_pattern), let(F.lower(token), lambda t: tests(t, hex_cells)))
               .when(token.rlike(b32_pattern), let(F.translate(token, "=", ""), lambda t: tests(t, b32_cells)))
               .otherwise(let(plain, lambda t: tests(t, b64_cells))), combined)


def rejection_limits(tokens: DataFrame, fdr: float) -> dict[int, float]:
    """For each band of lengths, the p-value up to which a string isn't random.

    The counts behind it are one small table: bands times steps of the grid.
    """
    step = F.floor(-F.log10("p") * GRID)
    counts: dict[int, dict[int, int]] = {}
    for band, at, n in tokens.groupBy("band", step.alias("step")).count().collect():
        counts.setdefault(band, {})[at] = n
    limits = {}
    for band, steps in counts.items():
        total, below, limits[band] = sum(steps.values()), 0, 0.0
        for at in sorted(steps, reverse=True):  # from the smallest p-values on
            below += steps[at]
            p = 10 ** (-at / GRID)  # the largest p-value of this step
            if p * total <= fdr * below:
                limits[band] = p
    return limits


def find_secrets(docs: DataFrame, text_col: str = "text", fdr: float = 0.01) -> DataFrame:
    """Adds nothing to the rows of ``docs`` but puts them beside their spans:
    the struct ``doc``, without the text, and ``spans`` in order, an array of
    ``start``, ``kind`` (a place in ``KINDS``) and ``end``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    band = sum((F.col("x.end") - F.col("x.start") >= least).cast("int") for least in BANDS)
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    tokens = where_any(text.rlike(TOKEN), matches(text, TOKEN))
    found = written(docs.select(
        F.struct(*rest).alias("doc"), base_spans(text).alias("base"),
        F.transform(tokens, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), randomness(t["found"]).alias("p"))).alias("tokens"),
    ), "secret-spans")
    limits = rejection_limits(found.select(F.explode("tokens").alias("x")).select("x.p", band.alias("band")), fdr)

    def random(t: Column) -> Column:
        limit = F.lit(0.0)
        for i, least in enumerate(BANDS):
            limit = F.when(t["end"] - t["start"] >= least, F.lit(limits.get(i + 1, 0.0))).otherwise(limit)
        return t["p"] > limit

    extra = of_kind(F.filter("tokens", random), KINDS.index("random"))
    return found.select("doc", F.array_sort(F.concat("base", extra)).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored document: how many credentials of each pattern it holds,
    a digest of their spans, and all spans with those of random strings."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [number_of("spans", k).alias(f"n_{KINDS[k]}") for k in range(3)]
    base = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select("doc.doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
