"""Forecast whether the next daily close is higher, from the feature table.

The features are turned into ratios, so that one logistic model fits symbols of
any price.  It is trained on earlier bars and judged on later ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.plans.features import feature_frame
from barwise.session import ensure_utc
from barwise.sources import provider
from barwise.sources.tables import written

HELD_BACK_DAYS = 90
# Prices and averages against the close; a ratio beyond this is a faulty price.
COMPARED = ("open", "high", "low", "sma_20", "sma_50", "ema_12", "ema_26", "bb_h", "bb_l")
LARGEST_RATIO = 1.0


def ratios() -> dict[str, Column]:
    """Model inputs: finite for every row, whatever its prices."""
    close = F.col("close")

    def share(value: Column) -> Column:
        bounded = F.least(F.greatest(value / close, F.lit(-LARGEST_RATIO)), F.lit(LARGEST_RATIO))
        return F.when(close > 0, F.nanvl(bounded, F.lit(0.0))).otherwise(0.0)

    inputs = {f"{name}_ratio": share(F.col(name) - close) for name in COMPARED}
    inputs |= {f"{name}_ratio": share(F.col(name)) for name in ("macd", "macd_signal", "macd_hist")}
    return inputs | {"rsi_ratio": F.col("rsi_14") / 100 - 0.5}


def direction_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each symbol's next daily close is higher.

    Rows whose next bar lies before the last 90 days are for training, the others
    for testing.  Prints the mean squared error of both parts."""
    ensure_utc(spark)
    bars = provider.daily_series(spark, root)
    w = Window.partitionBy("symbol").orderBy("bar_time")
    # What follows a bar is found before incomplete rows are dropped.
    bars = bars.withColumns({"next_time": F.lead("bar_time").over(w), "next_close": F.lead("close").over(w)})
    rows = feature_frame(bars, ["symbol"], keep=["next_time", "next_close"])
    cutoff = provider.read_provider_bars(spark, root, intervals=["1d"]).select(F.max("bar_time") - F.expr(f"INTERVAL {HELD_BACK_DAYS} DAYS")).scalar()
    part = F.when(F.col("next_time") < cutoff, "train").otherwise("test")
    rows = rows.select(
        "symbol", "bar_time", part.alias("part"), (F.col("next_close") > F.col("close")).cast("int").alias("up"),
        *[column.alias(name) for name, column in ratios().items()],
    )
    # The fit reads the rows many times.
    forecast = with_probability(written(rows, "forecast-rows"), list(ratios()))
    errors(forecast).show()
    return forecast


def with_probability(rows: DataFrame, inputs: list[str]) -> DataFrame:
    """Fit all rows of part 'train' with ``up`` present, and judge every row.

    If those rows show one outcome only, or none, their share of ups is the
    answer for all; without any it is a half."""
    train = rows.where("part = 'train' and up is not null")
    share, least, most = train.agg(F.avg("up"), F.min("up"), F.max("up")).first()
    columns = ["symbol", "bar_time", "part", "up"]
    if least == most:
        return rows.select(*columns, F.lit(0.5 if share is None else share).alias("up_probability"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="inputs"),
        LogisticRegression(featuresCol="inputs", labelCol="up", regParam=1e-4, maxIter=50),
    ]).fit(train)
    return model.transform(rows).select(*columns, vector_to_array("probability")[1].alias("up_probability"))


def errors(forecast: DataFrame) -> DataFrame:
    """Mean squared error per part, beside that of always answering its share
    of ups."""
    known = forecast.where("up is not null")
    return known.groupBy("part").agg(
        F.count("*").alias("rows"), F.avg((F.col("up_probability") - F.col("up")) ** 2).alias("error"), F.var_pop("up").alias("error_of_share")
    )
