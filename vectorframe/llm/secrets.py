"""Credentials in texts: known patterns, and strings that look random.

Known patterns are assignments to names such as ``password``, access keys and long
hexadecimal strings.  Any other long string is tried as hexadecimal, base 32, base 36
or base 64, whichever alphabet it fits.  Keys often stand behind a prefix or in a path,
so the long parts between separators are tried too, and groups of hexadecimal digits,
as in a UUID, are tried as one string.  Three tests ask whether its characters are a
random draw from that alphabet: a chi-squared test of equal frequencies, a test of the
number of runs above and below the middle of the alphabet, and the serial correlation
of neighbours.  Ordinary names, paths and words fail at least one.

A short string gives the tests less to go by than a long one.  Strings are therefore
judged within classes of length: the Benjamini-Hochberg procedure picks for each class
the level below which a string counts as not random, so that at most ``rate`` of the
strings put aside are random after all.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"


def _part(inside: str, beside: str) -> str:
    """Pattern of a whole run of ``inside`` that has a character of ``beside`` next to it."""
    return f"(?<=[{beside}])[{inside}]{{20,}}|(?<![{inside}])[{inside}]{{20,}}+(?=[{beside}])"


# Parts of candidates.  No two of these patterns, nor CANDIDATE, match the same string.
PARTS = [_part("A-Za-z0-9_-", "+/"), _part("A-Za-z0-9", "_-")]
GROUPS = r"(?<![A-Za-z0-9])[0-9A-Fa-f]{4,12}(?:[_-][0-9A-Fa-f]{4,12}){2,7}(?![A-Za-z0-9])"
KINDS = ["assign", "access", "hex", "random"]
LENGTHS = [20, 28, 40, 64, 128]  # where the classes of length begin
BLOCK = 128  # matches whose running total is taken in one go
LAST = 2**31 - 1  # beyond the end of any text
BINS = 400  # of the logarithm of a p-value, 20 to a power of ten

# What a string must hold to fit an alphabet, and the alphabet in order.
ENCODINGS = [
    (r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", "0123456789abcdef"),
    (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"^(?=.*[0-9])(?=.*[a-z])[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
]


def running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """The running total of an array of ints from 0, ``add`` being a sum or a maximum.

    Appending copies an array, so totals are taken within blocks, and of the blocks
    before: a text with very many matches stays affordable."""
    zero, none = F.lit(0), F.array().cast("array<int>")

    def within(block: Column, start: Column) -> Column:
        step = lambda out, x: F.array_append(out, add(F.coalesce(F.get(out, F.size(out) - 1), start), x))
        return F.aggregate(block, none, step)

    def totals(values: Column) -> Column:
        places = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int"))
        blocks = F.transform(places, lambda i: F.slice(values, i * BLOCK + 1, F.lit(BLOCK)))
        ends = within(F.transform(blocks, lambda block: F.aggregate(block, zero, add)), zero)
        return _let(ends, lambda ends: F.flatten(F.transform(blocks, lambda block, i: within(block, F.coalesce(F.get(ends, i - 1), zero)))))

    return _let(values, lambda values: F.when(F.size(values) > BLOCK, totals(values)).otherwise(within(values, zero)))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _sum(a: Column, b: Column) -> Column:
    return a + b


def _most(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches as (start, end, match) in characters,
    placed by the lengths of the matches and of the text between them."""

    def place(found: Column) -> Column:
        between = F.transform(F.split(text, pattern, -1), lambda b: F.length(b))
        steps = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, b: b + F.length(m))
        return F.zip_with(found, running(steps, _sum), lambda m, end: F.struct(
            (end - F.length(m)).alias("start"), end.alias("end"), m.alias("match")))

    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, place(found)).otherwise(none))


def upper_tail(z: Column) -> Column:
    """About the chance that a standard normal number exceeds z."""
    return _let(F.greatest(F.lit(-8.0), F.least(z, F.lit(12.0))), lambda z: 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z)))


def randomness(string: Column) -> Column:
    """The p-value of a string as a random draw from its alphabet, the least of three
    tests times three; null for a string that fits no alphabet."""
    alphabet = F.coalesce(*[F.when(F.regexp_like(string, F.lit(p)), F.lit(a)) for p, a in ENCODINGS])
    plain = F.translate(string, "-_", "+/")

    def tests(alphabet: Column) -> Column:
        codes = _let(plain, lambda plain: F.transform(F.split(plain, ""), lambda c: F.instr(alphabet, c).cast("double")))
        sized = F.struct(codes.alias("codes"), F.length(alphabet).cast("double").alias("size"), F.length(string).cast("double").alias("n"))

        def judge(sized: Column) -> Column:
            codes, size, n = sized["codes"], sized["size"], sized["n"]
            squares = F.aggregate(F.array_distinct(codes), F.lit(0.0), lambda s, c: s + F.pow(F.size(F.filter(codes, lambda x: x == c)), F.lit(2)))
            free = size - 1
            spread = 2 / (9 * free)
            uniform = (F.pow((squares * size / n - n) / free, F.lit(1 / 3)) - 1 + spread) / F.sqrt(spread)
            middle = size / 2
            high = F.size(F.filter(codes, lambda c: c > middle)).cast("double")
            pairs = F.arrays_zip(F.slice(codes, 1, F.size(codes) - 1).alias("a"), F.slice(codes, 2, F.size(codes)).alias("b"))
            runs = 1 + F.size(F.filter(pairs, lambda p: (p["a"] > middle) != (p["b"] > middle)))
            expected = 1 + (n - 1) / 2
            changes = F.abs(runs - expected) / F.sqrt((n - 1) / 4)
            mean = (size + 1) / 2
            serial = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - mean) * (p["b"] - mean))
            follows = F.abs(serial) / ((size * size - 1) / 12 * F.sqrt(n - 1))
            lopsided = F.abs(high - n / 2) / F.sqrt(n / 4)
            least = F.least(upper_tail(uniform), 2 * upper_tail(F.greatest(changes, lopsided)), 2 * upper_tail(follows))
            return F.least(F.lit(1.0), 3 * least)

        return _let(sized, judge)

    return _let(alphabet, lambda alphabet: F.when(alphabet.isNotNull(), tests(alphabet)))


def _outermost(spans: Column) -> Column:
    """Spans that lie in no other one, of spans that are nested or apart."""
    ordered = F.array_sort(F.transform(spans, lambda m: F.struct(m["start"].alias("start"), (-m["end"]).alias("back"), m["end"].alias("end"))))

    def outer(ordered: Column) -> Column:
        reached = running(F.transform(ordered, lambda m: m["end"]), _most)
        return _let(reached, lambda reached: F.filter(ordered, lambda m, i: (i == 0) | (F.get(reached, i - 1) < m["end"])))

    return _let(ordered, outer)


def _apart(spans: Column, known: Column) -> Column:
    """Those of ``spans`` that overlap none of ``known``, both as (start, end)."""

    def tagged(spans: Column, is_known: bool) -> Column:
        return F.transform(spans, lambda m: F.struct(m["start"].alias("start"), F.lit(not is_known).alias("asked"), m["end"].alias("end")))

    def free(both: Column) -> Column:
        # In order of start, known ones first: how far those before reach, and where the next one begins.
        reached = running(F.transform(both, lambda m: F.when(m["asked"], 0).otherwise(m["end"])), _most)
        back = running(F.transform(F.reverse(both), lambda m: F.when(m["asked"], 0).otherwise(LAST - m["start"])), _most)
        rows = F.arrays_zip(both.alias("m"), reached.alias("reached"), F.reverse(back).alias("next"))
        kept = F.filter(rows, lambda r: r["m"]["asked"] & (r["reached"] <= r["m"]["start"]) & (LAST - r["next"] >= r["m"]["end"]))
        return F.transform(kept, lambda r: F.struct(r["m"]["start"].alias("start"), r["m"]["end"].alias("end")))

    alone = F.transform(spans, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))
    both = F.array_sort(F.concat(tagged(spans, False), tagged(known, True)))
    return F.when((F.size(spans) == 0) | (F.size(known) == 0), alone).otherwise(_let(both, free))


def _class(length: Column) -> Column:
    return sum(((length >= b).cast("int") for b in LENGTHS[1:]), F.lit(0))


def _levels(spans: DataFrame, rate: float) -> list[float]:
    """For each class of length, the largest p-value of a string that is not random.

    Only counts by class and bin reach the driver, LENGTHS times BINS at most."""
    p = F.greatest(F.col("m.p"), F.lit(1e-30))
    place = F.least(F.floor(-20 * F.log10(p)), F.lit(BINS - 1)).cast("int")
    strings = spans.select(F.explode("random").alias("m")).filter("m.p IS NOT NULL")
    counts = strings.groupBy(_class(F.col("m.end") - F.col("m.start")).alias("length"), place.alias("bin")).count().collect()
    levels = []
    for length in range(len(LENGTHS)):
        bins = {r["bin"]: r["count"] for r in counts if r["length"] == length}
        total, below, level = sum(bins.values()), 0, 0.0
        for b in sorted(bins, reverse=True):
            below += bins[b]
            if 10 ** (-b / 20) <= rate * below / total:
                level = 10 ** (-b / 20)
        levels.append(level)
    return levels


def scan(docs: DataFrame, id_col: str = "doc_id", text: str = "text", rate: float = 0.01) -> DataFrame:
    """Secrets of every document: its id and ``spans``, an array of (start, order, end)
    sorted so, in characters with the end exclusive; ``order`` is the place in KINDS.

    Matches of one kind don't overlap; those of different kinds may, but a random
    string is left out where a known pattern covers part of it, and so are random parts
    of a random string.  Null and empty texts have no spans.  Repeated rows are judged
    each."""
    folder = work_dir(docs.sparkSession, "secrets")
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    lower = F.lower(body)
    named = F.contains(lower, F.lit("passw")) | F.contains(lower, F.lit("secret")) | F.contains(lower, F.lit("token")) | F.contains(lower, F.lit("api"))

    def found(test: Column, pattern: str) -> Column:
        return F.when(test, matches(body, pattern)).otherwise(none)

    long = F.regexp_like(body, F.lit(CANDIDATE))
    joined = F.transform(found(long, GROUPS), lambda m: m.withField("match", F.translate(m["match"], "_-", "")))
    candidates = F.concat(*[found(long, p) for p in [CANDIDATE, *PARTS]], F.filter(joined, lambda m: F.length(m["match"]) >= 20))

    docs.select(
        F.col(id_col).alias("id"),
        F.filter(found(named, ASSIGNMENT), lambda m: F.length(F.regexp_extract(m["match"], ASSIGNMENT, 2)) >= 6).alias("assign"),
        found(F.contains(body, F.lit("AKIA")), ACCESS_KEY).alias("access"),
        found(long, HEX).alias("hex"),
        F.transform(
            candidates, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), randomness(m["match"]).alias("p"))).alias("random"),
    ).write.parquet(folder)
    spans = docs.sparkSession.read.parquet(folder)

    levels = F.array(*[F.lit(x) for x in _levels(spans, rate)])
    is_random = F.filter("random", lambda m: m["p"] > F.element_at(levels, _class(m["end"] - m["start"]) + 1))
    apart = _let(is_random, lambda random: _apart(random, F.concat("assign", "access", "hex")))
    columns = [F.col("assign"), F.col("access"), F.col("hex"), _let(apart, _outermost)]

    def tagged(spans: Column, order: int) -> Column:
        return F.transform(spans, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end")))

    found = F.concat(*[tagged(c, order) for order, c in enumerate(columns)])
    return spans.select(F.col("id").alias(id_col), F.array_sort(found).alias("spans"))
