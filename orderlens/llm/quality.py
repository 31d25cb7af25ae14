"""Quality rules: reject documents that do not read like trusted text.

A document is scored by how much likelier its hashed words and pairs of words are
under the trusted documents than under the whole corpus: the log-likelihood
ratio of two multinomials over hash buckets, divided by the number of words and
pairs.  Both multinomials are counted over whole texts, in buckets that grow
with the corpus, and the ratios travel to the texts as one flat array of
floats, so texts are neither written nor shuffled to be scored.  Every document
is held against the same fixed threshold.  Simple counts over words and lines
catch what is too short or repeats itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import BLANKS, bring_back, let, read_corpus, set_aside, split_words
from orderlens.session import materialize

#: Fewest hash buckets of the two multinomials, as a power of two.
LEAST_BITS = 14
#: Ratios in one inner array of the ratio table, as a power of two.
BLOCK_BITS = 12
#: Most ids of trusted documents that are sent to every task (128 MB).
SENT_IDS = 1 << 24
#: Words or pairs that smooth the counts of a bucket.
PRIOR = 4
#: A document is kept if its mean log-likelihood ratio is at least this.
THRESHOLD = -0.2


def paired(hashes: Column, step: int) -> Column:
    """Each hash combined with the one ``step`` places on (alone where the text ends)."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def gram_buckets(hashes: Column, buckets: int) -> Column:
    """Buckets of all words, in the lower half, and of each word with the next, in the upper half, from the words' hashes."""
    half = buckets // 2
    place = lambda h: h.bitwiseAND(F.lit(half - 1))
    return F.concat(F.transform(hashes, place), F.transform(hashes, lambda h, i: place(F.hash(h, F.get(hashes, i + 1))) + F.lit(half)))


def covered_words(windows: Column, width: int) -> Column:
    """Number of places covered by windows of ``width`` whose hash occurs twice or more."""

    def repeated(ranked: Column) -> Column:
        same = lambda x, i: F.coalesce(x.h == F.get(ranked, i).h, F.lit(False))
        return F.filter(ranked, lambda x, i: same(x, i - 1) | same(x, i + 1))

    def steps(starts: Column) -> Column:
        return F.transform(starts, lambda p, i: F.least(p - F.coalesce(F.get(starts, i - 1), F.lit(-width)), F.lit(width)))

    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = F.sort_array(F.transform(let(ranked, repeated), lambda x: x.i))
    return F.aggregate(let(starts, steps), F.lit(0), lambda total, step: total + step)


def repeated_words(hashes: Column) -> Column:
    """How many words stand in 8-word windows that occur twice or more, from the hashes of the words.

    Windows cut short by the end of the text are hashed from fewer parts and match nothing.
    """

    def count(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered_words(windows, 8)).otherwise(0)

    pairs = let(hashes, lambda h: paired(h, 1))
    quads = let(pairs, lambda h: paired(h, 2))
    return let(let(quads, lambda h: paired(h, 4)), count)


def profile_text(docs: DataFrame) -> DataFrame:
    """Add word, symbol and repetition counts, ``base_failed`` and ``hashes`` (of the words, 32 bits each).

    Null text has no words.  Words are separated by ASCII white space.  The
    last word pairs with the end of the text, so there are as many pairs as words.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return (
        docs.withColumn("__words", split_words(F.col("text")))
        .withColumn("n_words", F.size("__words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("__words", "")).cast("long"))
        .withColumn("n_symbols", (F.size(F.split(text, "[#*$%&|<>]")) - 1).cast("long"))
        .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
        .withColumn("n_repeat_words", repeated_words(F.transform("__words", lambda w: F.xxhash64(w))).cast("long"))
        .withColumn("hashes", F.transform("__words", lambda w: F.hash(w)))
        .drop("__words")
    )


def corpus_buckets(text_bytes: int) -> int:
    """Hash buckets for a corpus of so many bytes: a power of two.

    Different words and pairs of a language grow about with the square root of
    its texts, and so do the buckets: 2**18 (1 MB of ratios) for half a
    gigabyte, 2**21 for 30 GB and 2**27 (512 MB) for 100 TB.
    """
    return 1 << max(LEAST_BITS, math.ceil(math.log2(8 * math.sqrt(max(text_bytes, 1)))))


def flag_trusted(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``text`` of all documents, with ``trusted`` 1 where the ``doc_id`` is in ``trusted``, else null.

    Up to ``SENT_IDS`` ids are sent to the texts, so that these stay where they are; more meet them in a shuffle.
    """
    ids = materialize(trusted.select("doc_id").where("doc_id IS NOT NULL").distinct()).withColumn("trusted", F.lit(1))
    return docs.select("doc_id", "text").join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, "doc_id", "left")


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, buckets: int) -> DataFrame:
    """``bucket`` and ``ratio``, the log-likelihood ratio of trusted to corpus text, for each bucket that occurs.

    All documents count for the corpus, and all whose ``doc_id`` is in
    ``trusted`` for the target.  Each bucket is smoothed by ``PRIOR`` words that
    are trusted as often as any other, so rare ones count little.  Without any
    trusted word all ratios are 0.
    """
    hashes = F.transform(split_words(F.col("text")), lambda w: F.hash(w))
    grams = flag_trusted(docs, trusted).select("trusted", F.explode(let(hashes, lambda h: gram_buckets(h, buckets))).alias("bucket"))
    seen = materialize(grams.groupBy("bucket").agg(F.count(F.lit(1)).alias("corpus"), F.count("trusted").alias("target")))
    total = seen.agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).first()
    if not total.target:
        return seen.select("bucket", F.lit(0.0).alias("ratio"))
    part = total.target / total.corpus
    return seen.select("bucket", F.log((F.col("target") + PRIOR * part) / ((F.col("corpus") + PRIOR) * part)).alias("ratio"))


def ratio_table(ratios: DataFrame, buckets: int) -> DataFrame:
    """One row, ``ratios``: the ratio of every bucket as a float, in arrays of ``2 ** BLOCK_BITS``; 0 where none is given."""
    every = ratios.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    in_order = lambda key, value: F.transform(F.sort_array(F.collect_list(F.struct(key, value))), lambda x: x[value])
    filled = every.join(ratios.select("bucket", F.col("ratio").cast("float")), "bucket", "left").fillna(0.0)
    blocks = filled.groupBy(F.shiftright("bucket", BLOCK_BITS).alias("block")).agg(in_order("bucket", "ratio").alias("part"))
    return blocks.agg(in_order("block", "part").alias("ratios"))


def ratio_sum(hashes: Column, ratios: Column, buckets: int) -> Column:
    """The sum of the ratios of a text's words and pairs, from the hashes of its words."""
    ratio = lambda r, g: F.get(F.get(r, F.shiftright(g, BLOCK_BITS)), g.bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)))
    return let(ratios, lambda r: F.aggregate(gram_buckets(hashes, buckets), F.lit(0.0), lambda total, g: total + ratio(r, g)))


def judge_quality(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add the base counts, ``score`` (mean log-likelihood ratio, 0 without words) and ``kept``.

    The texts are read three times, for their size, the counts and the scores.
    """
    buckets = corpus_buckets(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    table = materialize(ratio_table(likelihood_ratios(docs, trusted, buckets), buckets))
    return (
        profile_text(docs)
        .withColumn("__ratios", table.scalar())
        .withColumn("score", ratio_sum(F.col("hashes"), F.col("__ratios"), buckets) / F.greatest(2 * F.col("n_words"), F.lit(1)))
        .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
        .drop("hashes", "__ratios")
    )


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every document, with the counts behind it."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return judge_quality(docs, trusted_ids(spark, data_dir)).drop("text")


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the quality rules, unchanged.

    The verdicts are written before rows are dropped by them, as Catalyst would compute them twice otherwise.
    """
    judged = materialize(judge_quality(set_aside(docs, "doc_id", "text"), trusted_ids(spark, data_dir)))
    return bring_back(judged.where("kept"), docs.columns)
