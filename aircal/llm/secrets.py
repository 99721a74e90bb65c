"""Secret scans: known patterns, and strings that pass a battery of randomness tests.

A long run of code characters is read in the encoding it appears to have. If it holds
random bytes, its symbols are uniform over the alphabet, cross the middle as often as
chance has it, and don't depend on their predecessors. One test each gives a p-value;
Fisher's method combines the three.

Random strings have p-values spread evenly from 0 to 1, ordinary ones have p-values near
0. So the even part of the p-values, seen from 0.5 up, tells how many strings above any
threshold aren't random. Each distinct string counts once, however often it is repeated.
For each encoding and length class the lowest threshold is taken at which that share
stays within the false-discovery rate asked for: short strings, on which the tests have
little power, must pass a higher one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aircal.llm.sqlish import blocks, let, running

# Kinds in the order in which spans of one start are listed. Of each: what to search for
# and the least length of the group given.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]

CODED = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
FALSE_DISCOVERY_RATE = 0.05
_STEPS = 100  # of p-values in the counts from which thresholds follow
_SPANS = "array<struct<start:int,kind_no:int,end:int>>"

# Encodings from the narrowest alphabet to the widest: form, symbols in the order of their
# values, and other spellings of the last ones.
_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = {
    "hex": (r"^([0-9a-f]+|[0-9A-F]+)$", _DIGITS + "abcdef", "ABCDEF"),
    "base32": (r"^[A-Z2-7]+$", _UPPER + "234567", ""),
    "base62": (r"^[A-Za-z0-9]+$", _UPPER + _LOWER + _DIGITS, ""),
    "base64": (r"^.+$", _UPPER + _LOWER + _DIGITS + "+/", "-_"),
}
_ZERO = ord("0")  # stands for the value 0, the next character for 1 and so on


def matches(text: Column, kind_no: int, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Start and end in code points of each match whose ``group`` has ``least`` characters."""

    def placed(found: Column) -> Column:
        between, groups = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        steps = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda match, gap: F.length(match) + F.length(gap))
        rows = F.arrays_zip(running(steps, lambda a, b: a + b).alias("end"), F.transform(found, F.length).alias("size"), F.transform(groups, F.length).alias("length"))
        long = F.filter(rows, lambda row: row["length"] >= least)
        spans = F.transform(long, lambda row: F.struct((row["end"] - row["size"]).alias("start"), F.lit(kind_no).alias("kind_no"), row["end"].alias("end")))
        return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(_SPANS))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, to four digits."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _two_sided(z: Column) -> Column:
    return F.least(F.lit(1.0), 2 * _upper_tail(F.abs(z)))


def _cells(alphabet: str, other: str, k: int) -> Column:
    """How to deal an alphabet to ``k`` even cells: their names symbol by symbol, and shares.

    Cells of the lower half have lower-case names, those of the upper half upper-case ones.
    """
    names = _LOWER[: k // 2] + _UPPER[: k // 2]
    dealt = "".join(names[i * k // len(alphabet)] for i in range(len(alphabet)))
    cells = F.array(*(F.struct(F.lit(c).alias("name"), F.lit(dealt.count(c) / len(alphabet)).alias("share")) for c in names))
    return F.struct(F.lit(dealt + dealt[len(dealt) - len(other) :]).alias("dealt"), cells.alias("cells"))


def _as_symbols(row: Column) -> Column:
    """The code of ``row`` as values and as cells of the encoding it appears to have."""
    code, n = row["code"], F.length(row["code"])
    size = F.when(n < 32, "20").when(n < 48, "32").when(n < 96, "48").otherwise("96")
    read = F.lit(None)
    for name, (form, alphabet, other) in reversed(ENCODINGS.items()):
        values = "".join(chr(_ZERO + i) for i in range(len(alphabet)))
        # Five symbols a cell are expected at least.
        layout = F.when(n >= 80, _cells(alphabet, other, 16)).when(n >= 40, _cells(alphabet, other, 8)).otherwise(_cells(alphabet, other, 4))
        as_read = F.struct(
            F.lit(name).alias("encoding"),
            F.lit(alphabet + other).alias("symbols"),
            F.lit(values + values[len(values) - len(other) :]).alias("values"),
            layout.alias("layout"),
        )
        read = F.when(code.rlike(form), as_read).otherwise(read)
    return F.struct(row["span"].alias("span"), code.alias("code"), size.alias("size"), read.alias("read"))


def _counted(row: Column) -> Column:
    """What the three tests need of a code: cell counts, runs, and sums over neighbours."""
    read = row["read"]
    cells = F.call_function("translate", row["code"], read["symbols"], read["layout"]["dealt"])
    values = F.call_function("translate", row["code"], read["symbols"], read["values"])
    n = F.length(row["code"]).cast("double")

    def add(sums: Column, symbol: Column) -> Column:
        x = (F.ascii(symbol) - _ZERO).cast("double")
        return F.struct(x.alias("last"), (sums["x"] + x).alias("x"), (sums["xx"] + x * x).alias("xx"), (sums["xy"] + sums["last"] * x).alias("xy"))

    nothing = F.lit(0.0)
    # The last symbol counts as the neighbour of the first.
    start = F.struct((F.ascii(F.right(values, F.lit(1))) - _ZERO).cast("double").alias("last"), nothing.alias("x"), nothing.alias("xx"), nothing.alias("xy"))
    return F.struct(
        row["span"].alias("span"),
        F.concat_ws("-", read["encoding"], row["size"]).alias("class"),
        F.xxhash64(row["code"]).alias("key"),
        n.alias("n"),
        F.size(read["layout"]["cells"]).alias("k"),
        F.aggregate(read["layout"]["cells"], nothing, lambda total, c: total + F.pow(n - F.length(F.replace(cells, c["name"], F.lit(""))), F.lit(2)) / c["share"]).alias("squares"),
        F.regexp_count(cells, F.lit("[a-z]+|[A-Z]+")).alias("runs"),
        F.length(F.regexp_replace(cells, "[a-z]+", "")).cast("double").alias("ups"),
        F.aggregate(F.split(values, ""), start, add).alias("sums"),
    )


def _tested(row: Column) -> Column:
    """Combined p-value of the three tests."""
    n, sums, freedom = row["n"], row["sums"], row["k"] - 1
    # Chi-squared for uniformity, made normal by its cube root.
    spread = 2 / (9 * freedom)
    uniformity = _upper_tail((F.pow((row["squares"] / n - n) / freedom, F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread))
    expected = 2 * row["ups"] * (n - row["ups"]) / n + 1
    variance = (expected - 1) * (expected - 2) / (n - 1)
    runs = F.when(variance > 0, _two_sided((row["runs"] - expected) / F.sqrt(variance))).otherwise(0.0)
    around = n * sums["xx"] - sums["x"] * sums["x"]
    related = (n * sums["xy"] - sums["x"] * sums["x"]) / around
    correlation = F.when(around > 0, _two_sided((related + 1 / (n - 1)) * (n - 1) * F.sqrt(n - 2) / n)).otherwise(0.0)
    half = -sum(F.log(F.greatest(p, F.lit(1e-30))) for p in (uniformity, runs, correlation))
    return F.struct(row["span"].alias("span"), row["class"].alias("class"), row["key"].alias("key"), half.alias("half"))


def coded_strings(text: Column) -> Column:
    """Spans of long code-like runs with their class (encoding and length), hash and p-value.

    Each step is a pass of its own over the array, as Spark plans deeply nested functions
    for seconds in every task.
    """
    spans = matches(text, KINDS.index(RANDOM), CODED)
    rows = F.arrays_zip(spans.alias("span"), F.regexp_extract_all(text, F.lit(CODED), F.lit(0)).alias("code"))
    for step in (_as_symbols, _counted, _tested):
        rows = F.transform(rows, step)
    # Upper tail of chi-squared with six degrees of freedom at twice ``half``.
    tail = lambda h: F.exp(-h) * (1 + h + h * h / 2)
    return F.transform(rows, lambda row: F.struct(row["span"].alias("span"), row["class"].alias("class"), row["key"].alias("key"), tail(row["half"]).alias("p")))


def thresholds(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> dict[str, float]:
    """The least p-value of a random string for each class of strings that ``docs`` have.

    Classes are at most 16, whatever the corpus.
    """
    coded = docs.select(F.explode(coded_strings(F.col("text"))).alias("c"))
    strings = coded.select("c.class", "c.key", F.floor(F.col("c.p") * _STEPS).alias("step")).distinct()
    counts = strings.groupBy("class", "step").count()
    above = Window.partitionBy("class").orderBy(F.desc("step"))
    even = F.sum(F.when(F.col("step") >= _STEPS // 2, F.col("count"))).over(Window.partitionBy("class")) * 2
    found = counts.select("class", "step", F.sum("count").over(above).alias("passed"), even.alias("even"))
    fine = found.where(F.expr(f"passed - even * (1 - step / {_STEPS}) <= {rate} * passed"))
    return {r["class"]: r["step"] / _STEPS for r in fine.groupBy("class").agg(F.min("step").alias("step")).collect()}


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """``docs`` with ``secrets``: start, kind, number of the kind and end of each secret.

    Offsets are code points of the whole text, ends exclusive; spans are sorted by start,
    then by kind. Spans of a known pattern stand as they are, and random strings are added
    where they don't touch one. Null and empty texts have none. An input column ``secrets``
    is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    known = F.concat(*(matches(text, k, *rule) for k, rule in enumerate(PATTERNS.values())))
    least = thresholds(docs, rate)
    limits = F.create_map(*(F.lit(x) for pair in least.items() for x in pair)) if least else None

    def apart(rows: Column) -> Column:
        """Known spans and those random ones that no known one touches.

        In ``rows`` a random span stands where it ends, behind all that start before that;
        it is free if none of them reaches beyond its start.
        """
        reach = running(F.transform(rows, lambda r: F.when(r.span.kind_no != KINDS.index(RANDOM), r.span.end).otherwise(0)), lambda a, b: F.greatest(a, b))
        free = lambda r: (r["row"].span.kind_no != KINDS.index(RANDOM)) | (r["reach"] <= r["row"].span.start)
        return F.transform(F.filter(F.arrays_zip(rows.alias("row"), reach.alias("reach")), free), lambda r: r["row"].span)

    def with_random(found: Column) -> Column:
        passed = F.filter(found.coded, lambda c: c.p >= F.element_at(limits, c["class"]))
        # At one place, what ends there comes before what starts there.
        rows = F.concat(
            F.transform(found.known, lambda s: F.struct(s.start.alias("at"), F.lit(1).alias("starts"), s.alias("span"))),
            F.transform(passed, lambda c: F.struct(c.span.end.alias("at"), F.lit(0).alias("starts"), c.span.alias("span"))),
        )
        return F.when(F.size(passed) > 0, F.array_sort(let(F.array_sort(rows), apart))).otherwise(F.array_sort(found.known))

    spans = F.array_sort(known) if limits is None else let(F.struct(known.alias("known"), coded_strings(text).alias("coded")), with_random)
    names = F.array(*map(F.lit, KINDS))
    secrets = F.transform(spans, lambda s: F.struct(s.start.alias("start"), F.get(names, s.kind_no).alias("kind"), s.kind_no.alias("kind_no"), s.end.alias("end")))
    return docs.withColumn("secrets", secrets)


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` from ``find_secrets`` with each stretch covered by secrets replaced by ``mark``.

    The column ``secrets`` goes; a null text stays null.
    """

    def merged(spans: Column) -> Column:
        """Stretches covered by secrets, apart from each other; ``spans`` are sorted by start."""
        rows = F.arrays_zip(spans.start.alias("start"), running(spans.end, lambda a, b: F.greatest(a, b)).alias("end"))
        opens = lambda rows: F.filter(F.transform(rows, lambda r, i: F.struct(r["start"].alias("start"), F.coalesce(F.get(rows, i - 1)["end"], F.lit(0)).alias("before"), i.alias("i"))), lambda r: (r["i"] == 0) | (r["start"] >= r["before"]))
        end = lambda rows, found, i: F.coalesce(F.get(found, i + 1)["before"], F.get(rows, F.size(rows) - 1)["end"])
        return let(rows, lambda rows: let(opens(rows), lambda found: F.transform(found, lambda r, i: F.struct(r["start"].alias("start"), r["before"].alias("before"), end(rows, found, i).alias("end")))))

    def cleaned(stretches: Column) -> Column:
        """The text between the stretches, cut out of one long piece of it per block of them."""

        def piece(part: Column) -> Column:
            base = part[0]["before"]
            text = F.substring(F.col("text"), base + 1, F.get(part, F.size(part) - 1)["start"] - base)
            return let(text, lambda held: F.transform(part, lambda s: F.substring(held, s["before"] - base + 1, s["start"] - s["before"])))

        rest = F.substring(F.col("text"), F.get(stretches, F.size(stretches) - 1)["end"] + 1, F.length("text"))
        return F.array_join(F.concat(F.flatten(F.transform(blocks(stretches), piece)), F.array(rest)), mark)

    return docs.withColumn("text", F.when(F.size("secrets") > 0, let(merged(F.col("secrets")), cleaned)).otherwise(F.col("text"))).drop("secrets")
