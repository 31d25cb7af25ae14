"""What can be said about an order before its review arrives.

``history_at_purchase`` gives each order the record of its buyer and sellers
at the moment of purchase.  ``feature_drift_by_month`` shows when the orders of
a month no longer look like those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.timestamps import elapsed_days, month_start, parse_day_first_strict, parse_iso_time
from orderlens.operators.running import running_totals
from orderlens.plans.orders import rollup_order_lines, rollup_payment_rows
from orderlens.plans.sqlparts import day_first_time, iso_time, month_of
from orderlens.plans.sqlparts import elapsed_days as sql_days
from orderlens.session import materialize
from orderlens.sources.tables import read_tables

#: Numbers and names of an order whose distribution is watched.
NUMBERS = ["price", "freight_value", "total_items", "payment_installments", "payment_value", "delivery_days"]
NAMES = ["order_status", "customer_state"]


def totals_before(moments: DataFrame, events: DataFrame, key: str, amounts: list[str]) -> DataFrame:
    """``moments`` with the totals of ``amounts`` over the events of the same ``key`` that came before ``at``, not at it."""
    asked = moments.withColumns({a: F.lit(0).cast("long") for a in amounts}).withColumn("__event", F.lit(0))
    happened = events.where("at IS NOT NULL").withColumn("__event", F.lit(1))
    # At the same time moments sort before events, so the total up to a moment leaves those events out.
    both = asked.unionByName(happened, allowMissingColumns=True)
    return running_totals(both, key, [F.col("at"), F.col("__event")], amounts).where("__event = 0").drop("__event")


def order_histories(items: DataFrame, orders: DataFrame, customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per order and seller, what was known of the buyer and the seller when the order was placed.

    Orders without a purchase time are left out, but their deliveries and
    reviews count.  An order's own delivery and reviews never count for it,
    even if their times lie before the purchase.
    """
    bought = orders.select(
        "order_id", "customer_id", parse_iso_time("order_purchase_timestamp").alias("purchase"),
        parse_iso_time("order_delivered_customer_date").alias("delivered"), parse_iso_time("order_estimated_delivery_date").alias("estimated"),
    )
    answered = reviews.distinct().select("order_id", "review_score", parse_day_first_strict("review_answer_timestamp", "review answer time").alias("at"))
    sold = materialize(items.select("order_id", "seller_id").distinct())

    buyers = materialize(bought.join(customers.select("customer_id", "customer_unique_id"), "customer_id").where("purchase IS NOT NULL").select("order_id", "customer_unique_id", F.col("purchase").alias("at")))
    one = F.lit(1).cast("long")
    earlier_orders = totals_before(buyers, buyers.select("customer_unique_id", "at", one.alias("buyer_orders")), "customer_unique_id", ["buyer_orders"])

    nothing = lambda *names: {n: F.lit(0).cast("long") for n in names}
    delivered = bought.where("estimated IS NOT NULL AND delivered IS NOT NULL").select(
        "order_id", F.col("delivered").alias("at"), one.alias("deliveries"), (F.col("delivered") > F.col("estimated")).cast("long").alias("late_deliveries")
    )
    reviewed = answered.where("at IS NOT NULL").select(
        "order_id", "at", one.alias("reviews"), F.col("review_score").isNotNull().cast("long").alias("scored"), F.coalesce("review_score", F.lit(0)).cast("long").alias("stars")
    )
    amounts = ["deliveries", "late_deliveries", "reviews", "scored", "stars"]
    events = materialize(delivered.withColumns(nothing(*amounts[2:])).unionByName(reviewed.withColumns(nothing(*amounts[:2]))))
    placed = bought.where("purchase IS NOT NULL").select("order_id", F.col("purchase").alias("at"))
    own = events.join(placed.withColumnRenamed("at", "purchase"), "order_id").where("at < purchase").groupBy("order_id").agg(*[F.sum(a).alias(f"own_{a}") for a in amounts])
    records = totals_before(sold.join(placed, "order_id"), sold.join(events, "order_id").drop("order_id"), "seller_id", amounts)

    others = {a: F.col(a) - F.coalesce(f"own_{a}", F.lit(0)) for a in amounts}
    found = records.join(own, "order_id", "left").withColumns(others).join(earlier_orders.select("order_id", "buyer_orders"), "order_id", "left")
    mean = F.try_divide(F.col("stars").cast("double"), F.col("scored").cast("double")).alias("mean_score")
    return found.select("order_id", "seller_id", "buyer_orders", "deliveries", "late_deliveries", "reviews", mean)


def history_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record of buyer and sellers at each purchase, for models that judge new orders without looking ahead."""
    return order_histories(*read_tables(spark, data_dir, "order_items", "shop_orders", "customers", "order_reviews").values())


def watched_values(orders: DataFrame, items: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per order, with its purchase ``month``, ``NUMBERS`` as doubles and ``NAMES``."""
    purchase = parse_iso_time("order_purchase_timestamp")
    days = elapsed_days(purchase, parse_iso_time("order_delivered_customer_date"))
    dated = orders.select("order_id", "customer_id", "order_status", month_start(purchase).alias("month"), days.alias("delivery_days")).where("month IS NOT NULL")
    joined = (
        dated.join(rollup_order_lines(items).select("order_id", "price", "freight_value", "total_items"), "order_id", "left")
        .join(rollup_payment_rows(payments).select("order_id", "payment_installments", "payment_value"), "order_id", "left")
        .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    )
    return joined.select("month", *[F.col(n).cast("double").alias(n) for n in NUMBERS], *NAMES)


def monthly_drift(values: DataFrame, numbers: list[str], names: list[str]) -> DataFrame:
    """How far the values of each month lie from those of all earlier months together, from 0 (alike) to 1.

    For numbers this is the greatest distance between the two cumulative
    distributions (Kolmogorov-Smirnov), for names half the summed distance of
    the shares (total variation).  Missing values are left out, and so are
    months without values on either side.  Rows are first counted per value
    and month, so repeated values cost nothing further on.
    """
    pairs = [F.struct(F.lit(n).alias("feature"), F.col(n).alias("number"), F.lit(None).cast("string").alias("name")) for n in numbers]
    pairs += [F.struct(F.lit(n).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(n).alias("name")) for n in names]
    each = values.select("month", F.inline(F.array(*pairs))).where("number IS NOT NULL OR name IS NOT NULL")
    counted = materialize(each.groupBy("feature", "number", "name", "month").agg(F.count(F.lit(1)).alias("n")))
    months = [r.month for r in counted.select("month").distinct().orderBy("month").collect()]
    if not months:
        return counted.select("month", "feature", F.col("n").alias("month_values"), F.col("n").alias("earlier_values"), F.col("number").alias("drift"))
    columns = [f"m{i}" for i in range(len(months))]
    wide = counted.groupBy("feature", "number", "name").pivot("month", months).agg(F.sum("n")).toDF("feature", "number", "name", *columns).na.fill(0, columns)
    wide = materialize(wide)

    # Per row, the counts of each month and of all months before it, as two arrays.
    before = lambda counts: F.slice(
        F.aggregate(counts, F.array(F.lit(0).cast("long")), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n))), 1, len(months)
    )
    both = lambda df: df.withColumn("own", F.array(*columns)).withColumn("earlier", before(F.col("own")))
    sizes = both(wide.groupBy("feature").agg(*[F.sum(c).alias(c) for c in columns])).select("feature", F.col("own").alias("month_values"), F.col("earlier").alias("earlier_values"))
    upto = running_totals(wide.where("name IS NULL"), "feature", [F.col("number")], columns)
    gap = lambda i: F.abs(F.try_divide(F.col("own")[i], F.col("month_values")[i]) - F.try_divide(F.col("earlier")[i], F.col("earlier_values")[i]))
    gaps = lambda df: both(df).join(F.broadcast(sizes), "feature").groupBy("feature", "month_values", "earlier_values")
    places = range(len(months))
    drifts = gaps(upto).agg(F.array(*[F.max(gap(i)) for i in places]).alias("drift")).union(
        gaps(wide.where("name IS NOT NULL")).agg(F.array(*[F.sum(gap(i)) / 2 for i in places]).alias("drift"))
    )
    listed = F.arrays_zip(F.array(*map(F.lit, months)).alias("month"), "month_values", "earlier_values", "drift")
    return drifts.select("feature", F.explode(listed).alias("m")).select("m.month", "feature", "m.month_values", "m.earlier_values", "m.drift").where("month_values > 0 AND earlier_values > 0")


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months whose orders no longer look like the earlier ones that a model learned from."""
    tables = read_tables(spark, data_dir, "shop_orders", "order_items", "order_payments", "customers")
    return monthly_drift(watched_values(*tables.values()), NUMBERS, NAMES)


# ---------------------------------------------------------------- reference SQL

HISTORY_AT_PURCHASE_SQL = f"""
WITH o AS (
  SELECT order_id, customer_unique_id, {iso_time('order_purchase_timestamp')} AS t,
         {iso_time('order_delivered_customer_date')} AS d, {iso_time('order_estimated_delivery_date')} AS e
  FROM shop_orders LEFT JOIN customers USING (customer_id)
), sold AS (SELECT DISTINCT order_id, seller_id FROM order_items),
asked AS (SELECT order_id, seller_id, customer_unique_id, t FROM sold JOIN o USING (order_id) WHERE t IS NOT NULL),
answers AS (SELECT order_id, review_score, {day_first_time('review_answer_timestamp')} AS a FROM (SELECT DISTINCT * FROM order_reviews)),
bought AS (
  SELECT q.order_id, q.seller_id, count(*) AS n FROM asked q JOIN o ON o.customer_unique_id = q.customer_unique_id AND o.t < q.t GROUP BY ALL
), delivered AS (
  SELECT q.order_id, q.seller_id, count(*) AS n, sum(CAST(d > e AS INTEGER)) AS late
  FROM asked q JOIN sold s ON s.seller_id = q.seller_id AND s.order_id <> q.order_id JOIN o ON o.order_id = s.order_id
  WHERE d < q.t AND e IS NOT NULL GROUP BY ALL
), reviewed AS (
  SELECT q.order_id, q.seller_id, count(*) AS n, avg(review_score) AS mean_score
  FROM asked q JOIN sold s ON s.seller_id = q.seller_id AND s.order_id <> q.order_id JOIN answers r ON r.order_id = s.order_id
  WHERE a < q.t GROUP BY ALL
)
SELECT q.order_id, q.seller_id, CASE WHEN q.customer_unique_id IS NOT NULL THEN coalesce(b.n, 0) END AS buyer_orders,
       coalesce(d.n, 0) AS deliveries, CAST(coalesce(d.late, 0) AS BIGINT) AS late_deliveries, coalesce(r.n, 0) AS reviews, r.mean_score
FROM asked q LEFT JOIN bought b USING (order_id, seller_id) LEFT JOIN delivered d USING (order_id, seller_id) LEFT JOIN reviewed r USING (order_id, seller_id)
"""

FEATURE_DRIFT_BY_MONTH_SQL = f"""
WITH o AS (
  SELECT order_id, customer_id, order_status, {month_of(iso_time('order_purchase_timestamp'))} AS month,
         {sql_days(iso_time('order_purchase_timestamp'), iso_time('order_delivered_customer_date'))} AS delivery_days
  FROM shop_orders
), i AS (SELECT order_id, sum(price) AS price, sum(freight_value) AS freight_value, max(order_item_id) AS total_items FROM order_items GROUP BY order_id),
p AS (SELECT order_id, coalesce(sum(payment_installments), 0) AS payment_installments, coalesce(sum(payment_value), 0) AS payment_value FROM order_payments GROUP BY order_id),
f AS (SELECT * FROM o LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id) LEFT JOIN customers USING (customer_id) WHERE month IS NOT NULL),
v AS (
  {" UNION ALL ".join(f"SELECT month, '{n}' AS feature, CAST({n} AS DOUBLE) AS number, NULL AS name FROM f WHERE {n} IS NOT NULL" for n in NUMBERS)}
  UNION ALL {" UNION ALL ".join(f"SELECT month, '{n}', NULL, {n} FROM f WHERE {n} IS NOT NULL" for n in NAMES)}
), c AS (SELECT feature, number, name, month, count(*) AS n FROM v GROUP BY ALL),
grid AS (
  SELECT x.*, m.month, coalesce(c.n, 0) AS n
  FROM (SELECT DISTINCT feature, number, name FROM c) x JOIN (SELECT DISTINCT feature, month FROM c) m USING (feature)
  LEFT JOIN c ON c.feature = x.feature AND c.month = m.month AND c.number IS NOT DISTINCT FROM x.number AND c.name IS NOT DISTINCT FROM x.name
), seen AS (
  SELECT *, CASE WHEN name IS NULL THEN sum(n) OVER (PARTITION BY feature, month ORDER BY number) ELSE n END AS own,
         sum(n) OVER (PARTITION BY feature, month) AS month_values
  FROM grid
), both_sides AS (
  SELECT *, sum(own) OVER w AS earlier, sum(month_values) OVER w AS earlier_values FROM seen
  WINDOW w AS (PARTITION BY feature, number, name ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT month, feature, CAST(month_values AS BIGINT) AS month_values, CAST(earlier_values AS BIGINT) AS earlier_values,
       CASE WHEN max(name) IS NULL THEN max(abs(own / month_values - earlier / earlier_values))
            ELSE sum(abs(own / month_values - earlier / earlier_values)) / 2 END AS drift
FROM both_sides WHERE earlier_values > 0 GROUP BY ALL
"""
