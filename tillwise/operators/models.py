"""Models fitted with Spark ML: customer segments, recommendations, a sales forecast, basket completion.

All fitting is distributed (Spark ML estimators over DataFrames); only model
parameters live on the driver.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise import schema as S
from tillwise.operators.completion import SUGGESTED, suggest
from tillwise.operators.customers import customer_summary
from tillwise.operators.itemsets import invoice_item_sets, rules_between_items
from tillwise.operators.summaries import daily_sales
from tillwise.session import share_package, stored


def customer_segments(clean: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (k-means on standardized log features)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    latest = clean.agg(F.max(S.INVOICE_DATE).cast("date")).first()[0]
    base = customer_summary(clean).filter(F.col("last_purchase").isNotNull()).select(
        S.CUSTOMER_ID,
        F.datediff(F.lit(latest), F.col("last_purchase").cast("date")).alias("recency_days"),
        F.col("invoices").alias("frequency"),
        F.col("net_sales").alias("monetary"),
    )
    features = base.select(
        "*",
        F.log1p(F.col("recency_days").cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        (F.signum("monetary") * F.log1p(F.abs("monetary"))).alias("_mv"),
    )
    estimator = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_mv"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=seed),
        ]
    )
    features = stored(features)  # fitting passes over the customers many times
    model = estimator.fit(features)
    return model.transform(features).select(S.CUSTOMER_ID, F.col("segment").cast("int"), "recency_days", "frequency", "monetary")


def product_recommendations(clean: DataFrame, n: int = 10, rank: int = 16, seed: int = 7) -> DataFrame:
    """Top ``n`` products per customer that the customer has not bought, by implicit-feedback ALS.

    Feedback is the number of invoices in which the customer bought the product
    (refund lines excluded).  Customers who have bought about equally many
    products are asked for together, each group for as many more products as its
    members own, so everyone gets ``n`` new ones, or all that are left.
    """
    from pyspark.ml.recommendation import ALS

    bought = stored(
        clean.filter(F.col(S.CUSTOMER_ID).isNotNull() & ~F.col(S.REFUND))
        .groupBy(S.CUSTOMER_ID, S.STOCK_CODE)
        .agg(F.count_distinct(S.INVOICE).cast("float").alias("invoices"))
    )
    numbered = bought.select(S.STOCK_CODE).distinct().orderBy(S.STOCK_CODE).rdd.zipWithIndex().map(lambda x: (x[0][0], x[1]))
    codes = stored(clean.sparkSession.createDataFrame(numbered, f"{S.STOCK_CODE} string, item int"))
    ratings = bought.join(codes, S.STOCK_CODE).select(F.col(S.CUSTOMER_ID).cast("int").alias("user"), "item", "invoices")
    if ratings.isEmpty():
        return bought.select(S.CUSTOMER_ID, F.lit(0).alias("rank"), S.STOCK_CODE, F.lit(0.0).alias("score"))
    als = ALS(userCol="user", itemCol="item", ratingCol="invoices", implicitPrefs=True, rank=rank, seed=seed, nonnegative=True)
    model = als.fit(ratings)
    owned = stored(ratings.groupBy("user").agg(F.ceil(F.log2(F.count("*"))).cast("int").alias("size")))
    groups = [
        model.recommendForUserSubset(owned.where(F.col("size") == row.size), n + 2**row.size)
        for row in owned.select("size").distinct().collect()
    ]
    scored = reduce(DataFrame.unionByName, groups).select("user", F.explode("recommendations").alias("_r")).select("user", "_r.item", F.col("_r.rating").cast("double").alias("score"))
    fresh = scored.join(ratings, ["user", "item"], "left_anti").join(codes, "item")
    w = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col(S.STOCK_CODE))
    return fresh.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).select(
        F.col("user").cast("bigint").alias(S.CUSTOMER_ID), "rank", S.STOCK_CODE, "score"
    )


def daily_sales_forecast(clean: DataFrame, horizon: int = 28) -> DataFrame:
    """Net daily sales for the ``horizon`` days after the last day with sales.

    A linear model of the daily summary on a time trend and the weekday (one-hot),
    fitted with Spark ML; forecasts for days without history are the model's values.
    """
    from pyspark.ml.feature import OneHotEncoder, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    daily = stored(daily_sales(clean))  # each step of the fit reads the days anew
    origin = daily.agg(F.min(S.DATE), F.max(S.DATE)).first()
    start, last = origin[0], origin[1]

    def features(df: DataFrame) -> DataFrame:
        return df.withColumn("_t", F.datediff(F.col(S.DATE), F.lit(start)).cast("double")).withColumn(
            "_wd", F.weekday(S.DATE).cast("double")
        )

    encoder = OneHotEncoder(inputCols=["_wd"], outputCols=["_wdv"], dropLast=False).fit(features(daily))
    assembler = VectorAssembler(inputCols=["_t", "_wdv"], outputCol="_x")
    train = assembler.transform(encoder.transform(features(daily)))
    model = LinearRegression(featuresCol="_x", labelCol="DailySales", regParam=0.01).fit(train)
    future = daily.sparkSession.range(1, horizon + 1).select(F.date_add(F.lit(last), F.col("id").cast("int")).alias(S.DATE))
    scored = model.transform(assembler.transform(encoder.transform(features(future))))
    return scored.select(S.DATE, F.col("prediction").alias("forecast_sales"))


def basket_completion(clean: DataFrame, n: int = 3, min_support: float = 0.001) -> DataFrame:
    """For each invoice as an open basket, the ``n`` best products to add, from pair association rules.

    A candidate is the consequent of a rule whose antecedent is in the basket and
    which is not in it yet; candidates rank by their best confidence, then lift, then code.

    Of each product's rules, only the ``n`` best that lead to something new can matter, and they are
    among its first ``n + s`` rules if the basket has ``s`` products.  They are picked beside the
    basket, so nothing but the baskets is shuffled.  All rules are sent to the tasks: each needs
    its share of all invoices, so their number doesn't grow with the invoices.
    """
    share_package(clean.sparkSession)
    items = stored(invoice_item_sets(clean))
    best_first = [F.col("confidence").desc(), F.col("lift").desc(), F.col("consequent")]
    rules = rules_between_items(items, min_support).orderBy(*best_first).select("antecedent", "consequent", "confidence", "lift").toArrow()
    baskets = items.groupBy(S.INVOICE).agg(F.collect_list(S.STOCK_CODE).alias("basket"))
    return baskets.mapInArrow(partial(suggest, rules, n), SUGGESTED)
