"""How likely each customer is to buy again soon, from the days on which they bought so far."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import staged

FEATURES = ["rate", "recency"]


def _seen_at(sale_days: DataFrame, cutoff: Column, days: int) -> DataFrame:
    """What is known of each customer at the end of ``cutoff``, and whether they bought in the ``days`` days after it.

    ``rate`` is the logarithm of sale days per day since the first sale of all, ``recency`` that
    of the days since the customer's last sale."""
    known = F.col("sale_date") <= cutoff
    customers = sale_days.where(F.col("sale_date") <= F.date_add(cutoff, days)).groupBy("customer_email").agg(
        F.count_if(known).alias("sale_days"),
        F.max(F.when(known, F.col("sale_date"))).alias("last_sale"),
        F.bool_or(~known).alias("bought_again"),
    )
    watched = F.datediff(cutoff, sale_days.agg(F.min("sale_date")).scalar()) + 1
    return customers.where("sale_days > 0").select(
        "customer_email",
        F.log(F.col("sale_days") / watched).alias("rate"),
        F.log1p(F.datediff(cutoff, "last_sale")).alias("recency"),
        "bought_again",
    )


def repurchase_scores(fact_sales: DataFrame, days: int = 90) -> DataFrame:
    """Score customers by their probability of a sale in the last ``days`` days of the data.

    The score rests on sales up to the cutoff, ``days`` days before the newest sale.  A logistic
    regression learns from the state one period earlier and what happened up to the cutoff.
    Returns a row per customer with a sale up to the cutoff: ``customer_email``, ``score`` and
    ``bought_again``, what really happened.

    Sales without a customer or a date are left out.  If the earlier period has no customers
    who bought again, or none who did not, all get the same score: (buyers + 1) / (customers + 2).
    """
    sale_days = staged(fact_sales.select("customer_email", "sale_date").dropna().distinct(), "sale-days")
    newest = sale_days.agg(F.max("sale_date")).scalar()
    earlier = staged(_seen_at(sale_days, F.date_sub(newest, 2 * days), days), "earlier-customers")
    now = _seen_at(sale_days, F.date_sub(newest, days), days)
    customers, buyers = earlier.agg(F.count(F.lit(1)), F.count_if("bought_again")).first()
    if buyers in (0, customers):
        return now.select("customer_email", F.lit((buyers + 1) / (customers + 2)).alias("score"), "bought_again")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learner = LogisticRegression(labelCol="label", maxIter=100)
    model = learner.fit(vectors.transform(earlier.withColumn("label", F.col("bought_again").cast("double"))))
    # The fitted model refers to its session, which cannot be sent to tasks once a write was observed; its coefficients can.
    margin = F.lit(model.intercept)
    for name, weight in zip(FEATURES, model.coefficients, strict=True):
        margin += F.col(name) * float(weight)
    return now.select("customer_email", (1 / (1 + F.exp(-margin))).alias("score"), "bought_again")
