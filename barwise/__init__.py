"""barwise: price-bar analytics on Spark.

Loads or builds open/high/low/close/volume bars for many symbols at once,
computes technical indicators (moving averages, MACD, RSI, Bollinger Bands),
labels trends and signals, backtests a moving-average rule and keeps signals
current with Structured Streaming.

Layout:

- ``sources``: readers for the raw tables (provider bars, trade prints,
  landed CSV lines, dashboard requests) and the CSV sink.
- ``functions``: column expressions (labels, display formats, price change).
- ``operators``: DataFrame -> DataFrame building blocks (windows, exponential
  smoothing, backtest, resampling, ranking).
- ``plans``: jobs that read the tables under a folder and return a result.
- ``streaming``: incremental versions of the jobs.
"""

__version__ = "0.1.0"
