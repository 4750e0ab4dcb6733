"""How trading rules would have done: fills, equity, drawdown, tuning.

A rule is long or flat after every bar and trades one unit at the closes.  A
bar with a close earns the change from the latest earlier close if the rule was
long before it; equity is the initial balance plus what was earned so far.  A
position that changes on a bar without a close trades at the latest close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.operators import windows as win
from barwise.operators.asof import next_rows
from barwise.operators.indicators import add_indicators
from barwise.operators.smoothing import Smoother, exponential_fold, span_alpha
from barwise.plans.backtest import INITIAL_BALANCE, crossover_bars
from barwise.plans.daily import _daily
from barwise.plans.quality import add_medians
from barwise.session import ensure_utc
from barwise.sources import prints as tp
from barwise.sources import provider
from barwise.sources.tables import read_table, written

EMA_SPANS = (12, 26)
SMA_WINDOWS = (20, 50)


def signal_fills(spark: SparkSession, root: str) -> DataFrame:
    """The next trade print after each 15-minute crossover signal.

    A signal is known when its bar ends.  Signals known before the first or
    after the last print are left out.  Copies of a print are equal, so they
    need not be removed first."""
    ensure_utc(spark)
    bars = provider.interval_series(spark, root, intervals=["15m"]).select("symbol", "bar_time", "close")
    signals = crossover_bars(bars, ["symbol"]).where("step != 0").select(
        "symbol", "bar_time", F.when(F.col("step") == 1, "BUY").otherwise("SELL").alias("side"), "close",
        (F.col("bar_time").cast("timestamp") + F.expr("INTERVAL 15 MINUTES")).alias("known_at"),
    )
    prints = tp.valid_prints(tp.read_prints(spark, root))
    covered = prints.select(F.struct(F.min("ts").alias("first"), F.max("ts").alias("last"))).scalar()
    signals = signals.where((F.col("known_at") >= covered["first"]) & (F.col("known_at") <= covered["last"]))
    signals = written(signals, "signals")  # few rows, which the join reads three times
    filled = next_rows(signals, prints, "symbol", "known_at", "ts", ["print_id", "price"])
    price, wait = F.col("next.price"), F.unix_micros("next.ts") - F.unix_micros("known_at")
    return filled.select(
        "symbol", "bar_time", "side", "close",
        F.col("next.ts").alias("fill_time"), price.alias("fill_price"), (wait / 1e6).alias("wait_seconds"),
        F.when(F.col("close") != 0, (price - F.col("close")) / F.col("close") * 100).alias("slippage_pct"),
    )


def above(fast: str, slow: str) -> Column:
    """1 above, 0 below; null, which changes nothing, if equal or missing."""
    return F.when(F.col(fast) > F.col(slow), 1).when(F.col(fast) < F.col(slow), 0)


def walk_rules(bars: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Daily bars with, for each rule, its position after the bar (``name``),
    before it (``name_before``) and what the bar earned (``name_earned``); also
    ``price``, the latest close up to the bar, and ``price_before``.

    ``rules`` wants 1 or 0 at a bar, or null to stay.  All windows share one
    order, so this is one shuffle and one sort."""
    w = win.series_window(["symbol"])
    so_far = win.running(w)
    stayed = {name: F.coalesce(F.last(want, ignorenulls=True).over(so_far), F.lit(0)) for name, want in rules.items()}
    df = bars.withColumns(stayed | {"price": F.last("close", ignorenulls=True).over(so_far)})
    df = df.withColumns({f"{name}_before": F.lag(name, 1, 0).over(w) for name in ("price", *rules)} | {"price_before": F.lag("price").over(w)})
    change = F.coalesce(F.col("close") - F.col("price_before"), F.lit(0.0))
    return df.withColumns({f"{name}_earned": F.when(F.col(f"{name}_before") == 1, change).otherwise(0.0) for name in rules})


def strategy_report(spark: SparkSession, root: str, low: float = 30.0, high: float = 70.0) -> DataFrame:
    """Equity, trades and drawdown of the crossover and the RSI rule on each
    symbol's daily bars, beside holding it from its first close on."""
    bars = add_indicators(_daily(spark, root), ["symbol"], ["sma_strict", "ema_12", "rsi_14"], keep=[])
    rules = {
        "crossover": above("ema_12", "sma_strict"),
        "rsi": F.when(F.col("rsi_14") < low, 1).when(F.col("rsi_14") > high, 0),
        "hold": F.when(F.col("close").isNotNull(), 1),
    }
    w = win.series_window(["symbol"])
    so_far = win.running(w)
    df = walk_rules(bars, rules)
    df = df.withColumns({f"{r}_equity": INITIAL_BALANCE + F.sum(f"{r}_earned").over(so_far) for r in rules})
    df = df.withColumns(
        {f"{r}_peak": F.max(f"{r}_equity").over(so_far) for r in rules}
        | {f"{r}_bought": F.last(F.when((F.col(r) == 1) & (F.col(f"{r}_before") == 0), F.col("price")), ignorenulls=True).over(so_far) for r in rules}
    )

    def figures(rule: str) -> Column:
        sold = (F.col(rule) == 0) & (F.col(f"{rule}_before") == 1)
        won = F.when(sold, (F.col("price") > F.col(f"{rule}_bought")).cast("double"))
        return F.struct(
            F.lit(rule).alias("rule"),
            F.round(INITIAL_BALANCE + F.sum(f"{rule}_earned"), 6).alias("final_equity"),
            F.count(F.when(sold, 1)).alias("trades"),
            F.avg(won).alias("win_rate"),
            F.round(F.max(F.col(f"{rule}_peak") - F.col(f"{rule}_equity")), 6).alias("max_drawdown"),
            F.avg(F.when(F.col("close").isNotNull(), F.col(rule))).alias("exposure"),
        )

    report = df.groupBy("symbol").agg(F.array(*map(figures, rules)).alias("rules"), F.count("close").alias("closes"))
    return report.where("closes > 0").select("symbol", F.explode("rules").alias("_")).select("symbol", "_.*")


def walk_forward_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Choose the averages of the crossover rule by the profit of all earlier
    quarters, and measure the choice in the next one.

    All candidates are walked in one pass over a symbol's bars; after that, only
    one row a quarter is left."""
    w = win.series_window(["symbol"])
    means = {f"sma_{n}": win.sma_strict("close", w, n) for n in SMA_WINDOWS}
    bars = _daily(spark, root).select("symbol", "bar_time", "close").withColumns(means)
    bars = exponential_fold(bars, ["symbol"], "bar_time", [Smoother(f"ema_{n}", "close", span_alpha(n)) for n in EMA_SPANS])
    rules = {f"{span}_{n}": above(f"ema_{span}", f"sma_{n}") for span in EMA_SPANS for n in SMA_WINDOWS}
    df = walk_rules(bars, rules).where("close is not null")
    quarter = F.trunc(F.to_date("bar_time"), "quarter").alias("quarter")
    quarters = df.groupBy("symbol", quarter).agg(*[F.sum(f"{r}_earned").alias(r) for r in rules])
    order = Window.partitionBy("symbol").orderBy("quarter")
    past = order.rowsBetween(Window.unboundedPreceding, -1)
    choices = [
        F.struct(
            F.round(F.sum(f"{span}_{n}").over(past), 6).alias("train_profit"),
            F.lit(-span).alias("span"), F.lit(-n).alias("window"), F.round(f"{span}_{n}", 6).alias("test_profit"),
        )
        for span in EMA_SPANS for n in SMA_WINDOWS
    ]
    chosen = quarters.select("symbol", "quarter", F.array_max(F.array(*choices)).alias("best"), F.round("12_20", 6).alias("default_profit"))
    return chosen.where("best.train_profit is not null").select(
        "symbol", "quarter", (-F.col("best.span")).alias("ema_span"), (-F.col("best.window")).alias("sma_window"),
        "best.train_profit", "best.test_profit", "default_profit",
    )


def portfolio_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Two accounts per market: one spread over the assets whose crossover rule
    is long, one over all assets.

    An asset's return runs from its last usable close; bars whose close jumps
    away and back are not used.  An account without any held asset stands still."""
    markets = read_table(spark, root, "assets").select("symbol", "market")
    bars = crossover_bars(_daily(spark, root).select("symbol", "bar_time", "close"), ["symbol"])
    bars = bars.select("symbol", "bar_time", "close", "position").join(markets, "symbol").where("close is not null")
    clean = add_medians(bars, ["symbol"]).where("not suspect and close > 0")
    w = win.series_window(["symbol"])
    gain = F.col("close") / F.lag("close").over(w) - 1
    returns = clean.select("market", "bar_time", gain.alias("gain"), (F.lag("position").over(w) == 1).alias("long"))
    held = F.when(F.col("long"), F.col("gain"))
    days = returns.where("gain is not null").groupBy("market", "bar_time").agg(
        F.count(held).alias("held"), (1 + F.coalesce(F.avg(held), F.lit(0.0))).alias("signal"), (1 + F.avg("gain")).alias("hold")
    )
    so_far = win.running(win.series_window(["market"]))
    return days.select(
        "market", "bar_time", "held",
        *[(INITIAL_BALANCE * F.product(name).over(so_far)).alias(f"{name}_equity") for name in ("signal", "hold")],
    )
