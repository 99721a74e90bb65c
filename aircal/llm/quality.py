"""Quality rules: does a document read like trusted text or like the raw corpus?

Words and word pairs fall into hashed buckets. Two multinomials over the buckets are
counted, one over trusted documents and one over the whole corpus. A document's score is
the mean log-likelihood ratio of its buckets, so long and short documents compare, and a
fixed threshold decides on each document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircal.llm.sqlish import WHITE_SPACE, let, words
from aircal.llm.words import sampled, unused_name

BUCKETS = 1 << 16
# Trusted documents that make the target, unless a caller asks for more; the corpus counts cover all texts.
TRUSTED_TEXTS = 20_000
PRIOR = 20
LEAST_RATIO = -0.12
LEAST_WORDS = 10
REPEAT_WINDOW = 5
MOST_REPEATED = 20  # per cent of the words


def buckets(hashes: Column) -> Column:
    """Buckets of all words and of all pairs of neighbours."""
    single = F.transform(hashes, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))
    pairs = F.transform(hashes, lambda h, i: F.pmod(F.xxhash64(h, F.get(hashes, i + 1)), F.lit(BUCKETS)).cast("int"))
    return F.concat(single, F.slice(pairs, 1, F.greatest(F.size(hashes) - 1, F.lit(0))))


def repeated_words(hashes: Column) -> Column:
    """Number of words inside five-word windows that occur at least twice."""

    def covered(windows: Column) -> Column:
        ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            again = F.filter(s, lambda x, j: x.h.eqNullSafe(F.get(s, j - 1).h) | x.h.eqNullSafe(F.get(s, j + 1).h))
            return F.array_sort(F.transform(again, lambda x: x.i))

        return F.aggregate(
            let(ranked, places),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
            lambda sofar, i: F.struct(
                (sofar.n + i + REPEAT_WINDOW - F.greatest(i, sofar.reach)).alias("n"), (i + REPEAT_WINDOW).alias("reach")
            ),
            lambda sofar: sofar.n,
        )

    def counted(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered(windows)).otherwise(0)

    window = F.transform(
        F.sequence(F.lit(0), F.size(hashes) - REPEAT_WINDOW),
        lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(REPEAT_WINDOW))),
    )
    return F.when(F.size(hashes) >= REPEAT_WINDOW, let(window, counted)).otherwise(0)


def log_ratios(docs: DataFrame, trusted: DataFrame, trusted_texts: int) -> DataFrame:
    """One row: for each bucket the log of its share in trusted text over its share in all text.

    ``PRIOR`` occurrences at the corpus's own share are added to what trusted text has, so
    a bucket that few texts have says little; for the same reason one occurrence, which may
    be the rated document's own, is left out of the corpus's. Tasks count into at most ``BUCKETS`` rows each
    before anything is shuffled.
    """
    target = F.broadcast(sampled(trusted.select("doc_id"), trusted_texts).distinct().withColumn("trusted", F.lit(1)))
    hashed = docs.select("doc_id", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes")).join(target, "doc_id", "left")
    counts = (
        hashed.select(F.coalesce("trusted", F.lit(0)).alias("trusted"), F.explode(let(F.col("hashes"), buckets)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("n"), F.sum("trusted").alias("t"))
    )
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left").fillna(0, ["n", "t"])
    table = every.agg(F.array_sort(F.collect_list(F.struct("bucket", "n", "t"))).alias("rows"), (F.sum("t") / F.greatest(F.sum("n"), F.lit(1))).alias("share"))
    return table.select(F.transform("rows", lambda r: F.log((r.t + PRIOR) / (F.greatest(r.n - 1, F.lit(0)) * F.col("share") + PRIOR))).alias("ratios"))


def rate_quality(docs: DataFrame, trusted: DataFrame, least_ratio: float = LEAST_RATIO, trusted_texts: int = TRUSTED_TEXTS) -> DataFrame:
    """``docs`` with measures of the whole text, ``log_ratio``, ``base_failed`` and ``kept``.

    ``trusted`` lists the ``doc_id`` of documents known to be good; at most
    ``trusted_texts`` of them, picked by a hash, are counted as the target. The measures are
    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, how many of
    ``#*$%&|<>`` occur; ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, words in five-word windows found twice or more. ``base_failed``
    marks texts of fewer than ten words or with over a fifth of repeated ones. Others are
    kept if their mean log-ratio is at least ``least_ratio``. Null, empty and blank texts
    have no words and fail. If no trusted document has text, all buckets count alike and
    the ratio rejects nothing. Input columns of these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    measures = {
        "word_chars": F.length(F.translate(text, WHITE_SPACE, "")).cast("bigint"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("bigint"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
    }

    def rated(hashes: Column) -> Column:
        ratio = let(F.col(ratios), lambda r: F.aggregate(buckets(hashes), F.lit(0.0), lambda total, b: total + F.get(r, b)))
        return F.struct(
            F.size(hashes).cast("bigint").alias("n_words"),
            repeated_words(hashes).cast("bigint").alias("n_repeat_words"),
            (ratio / F.greatest(2 * F.size(hashes) - 1, F.lit(1))).alias("log_ratio"),
        )

    ratios = unused_name(docs, "ratios")
    found = let(F.transform(words(F.col("text")), lambda w: F.xxhash64(w)), rated)
    replaced = (*measures, "n_words", "n_repeat_words", "log_ratio", "base_failed", "kept")
    rest = [c for c in docs.columns if c not in replaced]
    # A row of its own holds what was found, so that filters on it don't work it out again.
    return (
        docs.select(*rest, *(m.alias(n) for n, m in measures.items()))
        .withColumn(ratios, log_ratios(docs, trusted, trusted_texts).scalar())
        .select(*rest, *measures, F.inline(F.array(found)))
        .withColumn("base_failed", F.expr(f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > {MOST_REPEATED} * n_words"))
        .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= least_ratio))
    )
