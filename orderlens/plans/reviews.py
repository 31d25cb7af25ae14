"""Review jobs: labels, strict answer-time parsing and de-duplication of versions.

A review can exist in several versions (a buyer edits it), one order can
carry two reviews and one review id can cover two orders.  ``clean_reviews``
reduces this to one current review per order and per review id, in two steps
whose order matters: first the latest version per order, then, among the
survivors, the latest per review id.  An order that loses its review in the
second step does not fall back to another one.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.columns import any_present_flag, threshold_label
from orderlens.functions.timestamps import parse_day_first_strict, parse_iso_time
from orderlens.operators.relational import keep_latest, preview
from orderlens.operators.distributions import value_counts
from orderlens.operators.skew import lookup_join
from orderlens.plans.sqlparts import day_first_time
from orderlens.session import materialize
from orderlens.sources.tables import read_table

#: A text score this close to 0 speaks for neither side.
ROUNDING = 1e-9


def label_reviews(reviews: DataFrame) -> DataFrame:
    """Add ``positive_review`` (score at least 4) and ``historical_review`` (has a comment)."""
    return reviews.select(
        "review_id",
        "order_id",
        "review_score",
        threshold_label("review_score", 4).alias("positive_review"),
        any_present_flag(["review_comment_title", "review_comment_message"]).alias("historical_review"),
    )


def type_reviews(reviews: DataFrame) -> DataFrame:
    """Typed review rows: ISO creation date (lenient), day-first answer time (strict)."""
    return reviews.select(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        parse_iso_time("review_creation_date").alias("review_creation_date"),
        parse_day_first_strict("review_answer_timestamp", "review answer time").alias("review_answer_timestamp"),
    )


def clean_review_versions(reviews: DataFrame) -> DataFrame:
    """One current review per order and per review id (see the module notes).

    Step 1 keeps, per order, the version with the latest answer time (a
    missing time counts as latest), ties to the larger review id.  Step 2
    keeps, per review id, the survivor with the latest answer time, ties to
    the larger order id.  Unparseable answer text fails the job.
    """
    typed = reviews.select(
        "order_id",
        "review_id",
        "review_score",
        "review_creation_date",
        parse_day_first_strict("review_answer_timestamp", "review answer time").alias("review_answer_timestamp"),
        any_present_flag(["review_comment_title", "review_comment_message"]).alias("historical_review"),
    )
    per_order = keep_latest(
        typed,
        ["order_id"],
        "review_answer_timestamp",
        [
            F.col("review_id").desc_nulls_last(),
            F.col("review_score").desc_nulls_last(),
            F.col("review_creation_date").desc_nulls_last(),
            F.col("historical_review").desc(),
        ],
    )
    return keep_latest(
        per_order,
        ["review_id"],
        "review_answer_timestamp",
        [F.col("order_id").desc_nulls_last()],
    )


# ---------------------------------------------------------------- jobs


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current review per order and per review id, with comment flag and answer time."""
    return clean_review_versions(read_table(spark, data_dir, "order_reviews"))


def review_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review row labelled positive or not, and flagged for a comment."""
    return label_reviews(read_table(spark, data_dir, "order_reviews"))


def review_answer_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review's answer time parsed strictly; bad text fails the job."""
    r = read_table(spark, data_dir, "order_reviews")
    return r.select(
        "review_id",
        "order_id",
        parse_day_first_strict("review_answer_timestamp", "review answer time").alias("answer_time"),
    )


def words_of(text: str | Column) -> Column:
    """The words of a text: a letter or digit and all letters, digits and marks that follow."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"), F.lit(0))


def comment_words() -> Column:
    """The distinct words of a review's title and message, in lower case and with composed accents."""

    @F.pandas_udf("string")
    def composed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: None if text is None else unicodedata.normalize("NFC", text).lower())

    return F.array_union(words_of(composed("review_comment_title")), words_of(composed("review_comment_message")))


def count_words_by_outcome(reviews: DataFrame) -> DataFrame:
    """Per word of titles and messages: the reviews that have it, and how many of them are positive.

    Case does not matter, nor whether an accent is a character of its own.
    Exact repeated rows count once, and a word once for each row.
    """
    positive = threshold_label("review_score", 4).alias("positive")
    found = reviews.distinct().select(positive, F.explode(comment_words()).alias("word"))
    counted = found.groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.sum("positive").alias("positive_reviews"))
    return counted.withColumn("positive_share", F.col("positive_reviews") / F.col("reviews"))


def judge_by_words(reviews: DataFrame) -> DataFrame:
    """How positive each review's words are among all other reviews, and whether its score says the opposite.

    ``text_score`` adds up, over the distinct words of a review, the log odds
    of meeting the word in a positive against a negative review.  The review
    itself is taken out of the counts, so its own score has no say.  Exact
    repeated rows count once; reviews without words are left out.
    """
    label = threshold_label("review_score", 4).alias("positive")
    worded = materialize(
        reviews.distinct()
        .select("review_id", "order_id", "review_score", label, comment_words().alias("words"))
        .where(F.size("words") > 0)
        .withColumn("row", F.monotonically_increasing_id())
    )
    size = worded.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("positive"), F.lit(0)).alias("good"), F.sum(F.size("words")).alias("words")).first()
    said = worded.select("row", "review_id", "order_id", "review_score", "positive", F.explode("words").alias("word"))
    counts = materialize(said.groupBy("word").agg(F.sum("positive").alias("p"), F.sum(1 - F.col("positive")).alias("n")))
    # At most a thousand words can hold a thousandth of all uses each.
    common = counts.where(F.col("p") + F.col("n") >= (size.words or 0) / 1000).select("word")
    own = F.col("positive")
    odds = lambda count, rows: F.log((count + 1) / (rows + 2))
    weight = odds(F.col("p") - own, F.lit(size.good) - own) - odds(F.col("n") - (1 - own), F.lit(size.rows - size.good) - (1 - own))
    scored = (
        lookup_join(said, counts, "word", "inner", common, ["row"])
        .groupBy("row", "review_id", "order_id", "review_score", "positive")
        .agg(F.sum(weight).alias("text_score"))
    )
    opposite = F.when(own == 1, F.col("text_score") < -ROUNDING).otherwise(F.col("text_score") > ROUNDING)
    return scored.select("review_id", "order_id", "review_score", "text_score", opposite.alias("contradicts"))


def contradicting_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose words speak against their stars, as after a wrong click."""
    return judge_by_words(read_table(spark, data_dir, "order_reviews"))


def comment_words_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of review titles and messages go with good and with bad reviews."""
    return count_words_by_outcome(read_table(spark, data_dir, "order_reviews"))


def duplicate_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows whose order id occurs on several rows, with that number of rows."""
    from orderlens.operators.relational import group_rows

    r = read_table(spark, data_dir, "order_reviews")
    sized = group_rows(r, "order_id", "occurrences")
    return sized.where(F.col("occurrences") >= 2)


def first_answered_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five review rows answered earliest (missing answer times last)."""
    r = type_reviews(read_table(spark, data_dir, "order_reviews"))
    top = preview(
        r,
        [
            F.col("review_answer_timestamp").asc_nulls_last(),
            F.col("review_id").asc_nulls_last(),
            F.col("order_id").asc_nulls_last(),
        ],
        n=5,
    )
    return top.select(
        F.col("rank").cast("int"), "review_id", "order_id", "review_score", "review_answer_timestamp"
    )


def review_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews per score, with the share of all scored reviews."""
    c = clean_review_versions(read_table(spark, data_dir, "order_reviews"))
    vc = value_counts(c, "review_score")
    return vc.select(
        F.col("value").cast("int").alias("review_score"),
        F.col("rows").alias("reviews"),
        "share",
    )


# ---------------------------------------------------------------- reference SQL

_ANSWER = day_first_time("review_answer_timestamp")

CLEANED_REVIEWS_SQL = f"""
WITH r AS (
  SELECT order_id, review_id, review_score, review_creation_date,
         {_ANSWER} AS review_answer_timestamp,
         CAST((review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL) AS INTEGER) AS historical_review
  FROM order_reviews
), s1 AS (
  SELECT * FROM r
  QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY review_answer_timestamp DESC NULLS FIRST, review_id DESC NULLS LAST,
             review_score DESC NULLS LAST, review_creation_date DESC NULLS LAST, historical_review DESC) = 1
)
SELECT order_id, review_id, review_score, review_creation_date, review_answer_timestamp, historical_review
FROM s1
QUALIFY row_number() OVER (PARTITION BY review_id
  ORDER BY review_answer_timestamp DESC NULLS FIRST, order_id DESC NULLS LAST) = 1
"""

REVIEW_LABELS_SQL = """
SELECT review_id, order_id, review_score,
       CASE WHEN review_score >= 4 THEN 1 ELSE 0 END AS positive_review,
       CAST((review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL) AS INTEGER) AS historical_review
FROM order_reviews
"""

REVIEW_ANSWER_TIMES_SQL = f"""
SELECT review_id, order_id, {_ANSWER} AS answer_time FROM order_reviews
"""

DUPLICATE_REVIEW_ROWS_SQL = """
SELECT * FROM (
  SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
         review_creation_date, review_answer_timestamp,
         count(*) OVER (PARTITION BY order_id) AS occurrences
  FROM order_reviews)
WHERE occurrences >= 2
"""

FIRST_ANSWERED_REVIEWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY answer NULLS LAST, review_id, order_id) AS INTEGER) AS rank,
       review_id, order_id, review_score, answer AS review_answer_timestamp
FROM (SELECT *, {_ANSWER} AS answer FROM order_reviews)
ORDER BY answer NULLS LAST, review_id, order_id
LIMIT 5
"""

REVIEW_SCORE_COUNTS_SQL = f"""
WITH c AS ({CLEANED_REVIEWS_SQL})
SELECT review_score, count(*) AS reviews,
       count(*) / sum(count(*)) OVER () AS share
FROM c WHERE review_score IS NOT NULL GROUP BY review_score
"""

_WORDS = "regexp_extract_all(lower(nfc_normalize(coalesce({}, ''))), '[\\p{{L}}\\p{{Nd}}][\\p{{L}}\\p{{Nd}}\\p{{M}}]*')"

COMMENT_WORDS_BY_OUTCOME_SQL = f"""
SELECT word, count(*) AS reviews, CAST(sum(positive) AS BIGINT) AS positive_reviews, sum(positive) / count(*) AS positive_share
FROM (SELECT CASE WHEN review_score >= 4 THEN 1 ELSE 0 END AS positive,
             unnest(list_distinct({_WORDS.format('review_comment_title')} || {_WORDS.format('review_comment_message')})) AS word
      FROM (SELECT DISTINCT * FROM order_reviews))
GROUP BY word
"""

CONTRADICTING_REVIEWS_SQL = f"""
WITH r AS (
  SELECT row_number() OVER () AS id, review_id, order_id, review_score, CASE WHEN review_score >= 4 THEN 1 ELSE 0 END AS positive,
         list_distinct({_WORDS.format('review_comment_title')} || {_WORDS.format('review_comment_message')}) AS words
  FROM (SELECT DISTINCT * FROM order_reviews)
), kept AS (SELECT * FROM r WHERE len(words) > 0),
said AS (SELECT id, positive, unnest(words) AS word FROM kept),
counts AS (SELECT word, sum(positive) AS p, sum(1 - positive) AS n FROM said GROUP BY word),
totals AS (SELECT sum(positive) AS good, sum(1 - positive) AS bad FROM kept),
scores AS (
  SELECT id, sum(ln((p - positive + 1) / (good - positive + 2)) - ln((n - 1 + positive + 1) / (bad - 1 + positive + 2))) AS text_score
  FROM said JOIN counts USING (word), totals GROUP BY id
)
SELECT review_id, order_id, review_score, text_score,
       CASE WHEN positive = 1 THEN text_score < -1e-9 ELSE text_score > 1e-9 END AS contradicts
FROM kept JOIN scores USING (id)
"""
