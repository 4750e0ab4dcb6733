"""Replay of a time-to-live cache over a request log.

Per cache key, in request-time order, the first request fetches; a later
request fetches when it comes at least ``ttl`` after the key's latest fetch
and is served from the cache otherwise.  Whether a request fetches depends
on the previous *fetch*, not the previous request, so this is a fold.

- ``mark_fetches`` flags every request: requests are hash-partitioned by
  key and sorted, and ``mapInPandas`` walks each partition, jumping from
  fetch to fetch with a binary search and carrying the key's latest fetch
  into the next Arrow batch.  One key is one task.
- ``count_fetches_blocked`` counts fetches per key with the key's requests
  cut into time blocks that run in parallel (a popular key is spread over
  many tasks); only a small candidate table per block is replayed in order.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _boundaries(pdf: pd.DataFrame, cols: Sequence[str]) -> np.ndarray:
    """True where a row starts a new group of ``cols`` (rows are sorted)."""
    change = np.zeros(len(pdf), dtype=bool)
    change[0] = True
    for c in cols:
        v = pdf[c].to_numpy()
        change[1:] |= v[1:] != v[:-1]
    return change


def _mark(times: np.ndarray, gid: np.ndarray, ttl: int, carry: int | None) -> np.ndarray:
    """Fetch flags for sorted ``times`` (microseconds) grouped by ``gid``;
    ``carry`` is the first group's latest fetch from an earlier batch."""
    n = len(times)
    fetch = np.zeros(n, dtype=bool)
    starts = np.flatnonzero(np.r_[True, gid[1:] != gid[:-1]])
    ends = np.r_[starts[1:], n]
    for g, (a, b) in enumerate(zip(starts, ends)):
        seg = times[a:b]
        if g == 0 and carry is not None:
            i = int(np.searchsorted(seg, carry + ttl, side="left"))
        else:
            i = 0
        while i < len(seg):
            fetch[a + i] = True
            i = int(np.searchsorted(seg, seg[i] + ttl, side="left"))
    return fetch


def mark_fetches(
    requests: DataFrame,
    key: Sequence[str],
    time_col: str,
    tie_col: str,
    ttl_seconds: int = 300,
) -> DataFrame:
    """Append boolean ``fetch`` to every request."""
    k = list(key)
    staged = (
        requests.withColumn("_t", F.unix_micros(F.col(time_col)))
        .repartition(*k)
        .sortWithinPartitions(*k, "_t", tie_col)
    )
    schema = T.StructType(list(staged.schema.fields) + [T.StructField("fetch", T.BooleanType())])
    ttl = int(ttl_seconds) * 1_000_000

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key = None
        last_fetch: int | None = None
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[k]
            change = np.zeros(len(pdf), dtype=bool)
            change[0] = True
            for c in k:
                v = keys[c].to_numpy()
                change[1:] |= v[1:] != v[:-1]
            gid = np.cumsum(change)
            first = tuple(keys.iloc[0])
            carry = last_fetch if first == last_key else None
            times = pdf["_t"].to_numpy(dtype=np.int64)
            fetch = _mark(times, gid, ttl, carry)
            last_start = int(np.flatnonzero(change)[-1])
            tail = np.flatnonzero(fetch[last_start:])
            if tail.size:
                last_fetch = int(times[last_start + tail[-1]])
            elif last_start != 0 or carry is None:
                last_fetch = None
            last_key = tuple(keys.iloc[-1])
            yield pdf.assign(fetch=fetch)

    return staged.mapInPandas(fold, schema).drop("_t")


def _candidates_vectorised(t: np.ndarray, gid: np.ndarray, ttl: int):
    """For rows sorted by (group, time): the rows that can be their block's
    first fetch (within ``ttl`` of the block's first request, plus the first
    one after), and for each the last fetch and fetch count of the chain
    that starts there.  All blocks of the batch are walked together."""
    starts = np.flatnonzero(np.r_[True, gid[1:] != gid[:-1]])
    first_t = t[starts]
    g = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(t)]))
    shift = int((t - first_t[g]).max()) + ttl + 1 if len(t) else 1  # keeps the blocks apart
    comp = g.astype(np.int64) * shift + (t - first_t[g])
    within = (t - first_t[g]) < ttl
    after = np.searchsorted(comp, np.arange(len(starts), dtype=np.int64) * shift + ttl, side="left")
    after_ok = (after < len(t)) & (g[np.minimum(after, len(t) - 1)] == np.arange(len(starts)))
    cand = np.union1d(np.flatnonzero(within), after[after_ok])
    cur = cand.copy()
    count = np.ones(len(cand), dtype=np.int64)
    active = np.ones(len(cand), dtype=bool)
    while active.any():
        nxt = np.searchsorted(comp, comp[cur] + ttl, side="left")
        ok = active & (nxt < len(t))
        ok &= g[np.minimum(nxt, len(t) - 1)] == g[cur]
        cur = np.where(ok, nxt, cur)
        count = count + ok.astype(np.int64)
        active = ok
    return cand, t[cur], count


def count_fetches_blocked(
    requests: DataFrame,
    key: Sequence[str],
    time_col: str,
    tie_col: str,
    ttl_seconds: int = 300,
    block_ttls: int = 64,
) -> DataFrame:
    """Requests and fetches per cache key, with a key's requests cut into
    time blocks of ``block_ttls`` lifetimes that are replayed in parallel.

    A block's outcome depends on the fetch before it only through which
    request becomes its first fetch, and only requests within one lifetime
    of the block's first request (plus the next one) can be that.  Stage 1
    walks the chain from every such candidate (vectorised over all blocks of
    an Arrow batch); stage 2 replays each key over its blocks' candidate
    tables, which hold about 1/``block_ttls`` of the requests."""
    k = list(key)
    ttl = int(ttl_seconds) * 1_000_000
    block_us = ttl * int(block_ttls)
    staged = (
        requests.select(*k, F.unix_micros(F.col(time_col)).alias("_t"), F.col(tie_col).alias("_tie"))
        .withColumn("_blk", F.floor(F.col("_t") / F.lit(block_us)).cast("long"))
        .repartition(*k, "_blk")
        .sortWithinPartitions(*k, "_blk", "_t", "_tie")
    )
    cand_schema = T.StructType(
        [staged.schema[c] for c in k]
        + [
            T.StructField("_blk", T.LongType()),
            T.StructField("_cand", T.LongType()),
            T.StructField("_exit", T.LongType()),
            T.StructField("_n", T.LongType()),
        ]
    )
    group_cols = [*k, "_blk"]

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            if pdf.empty:
                continue
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            change = _boundaries(pdf, group_cols)
            last_start = int(np.flatnonzero(change)[-1])
            # The last block may continue in the next batch: hold it back.
            carry = pdf.iloc[last_start:].reset_index(drop=True)
            done = pdf.iloc[:last_start]
            if not done.empty:
                yield _candidate_rows(done, change[:last_start], group_cols, ttl)
        if carry is not None and not carry.empty:
            yield _candidate_rows(carry, _boundaries(carry, group_cols), group_cols, ttl)

    cands = staged.mapInPandas(candidates, cand_schema)
    ordered = cands.repartition(*k).sortWithinPartitions(*k, "_blk", "_cand")
    out_schema = T.StructType([staged.schema[c] for c in k] + [T.StructField("fetches", T.LongType())])

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur_key = None
        last_fetch = None
        total = 0
        pending = None
        results = []

        def close_block(cand, exits, ns):
            nonlocal last_fetch, total
            i = 0 if last_fetch is None else int(np.searchsorted(cand, last_fetch + ttl, side="left"))
            if i < len(cand):
                last_fetch = int(exits[i])
                total += int(ns[i])

        for pdf in batches:
            if pdf.empty:
                continue
            if pending is not None:
                pdf = pd.concat([pending, pdf], ignore_index=True)
            blk_change = _boundaries(pdf, [*k, "_blk"])
            key_change = _boundaries(pdf, k)
            starts = np.flatnonzero(blk_change)
            last_start = int(starts[-1])
            pending = pdf.iloc[last_start:].reset_index(drop=True)
            cand = pdf["_cand"].to_numpy(dtype=np.int64)
            exits = pdf["_exit"].to_numpy(dtype=np.int64)
            ns = pdf["_n"].to_numpy(dtype=np.int64)
            keyvals = pdf[k].to_numpy(dtype=object)
            ends = np.r_[starts[1:], len(pdf)]
            for a, b in zip(starts[:-1], ends[:-1]):
                kk = tuple(keyvals[a])
                if cur_key is not None and kk != cur_key:
                    results.append((*cur_key, total))
                    last_fetch, total = None, 0
                cur_key = kk
                close_block(cand[a:b], exits[a:b], ns[a:b])
            if len(results) > 1000:
                yield pd.DataFrame(results, columns=[*k, "fetches"])
                results = []
        if pending is not None and not pending.empty:
            kk = tuple(pending[k].to_numpy(dtype=object)[0])
            if cur_key is not None and kk != cur_key:
                results.append((*cur_key, total))
                last_fetch, total = None, 0
            cur_key = kk
            close_block(
                pending["_cand"].to_numpy(dtype=np.int64),
                pending["_exit"].to_numpy(dtype=np.int64),
                pending["_n"].to_numpy(dtype=np.int64),
            )
        if cur_key is not None:
            results.append((*cur_key, total))
        if results:
            yield pd.DataFrame(results, columns=[*k, "fetches"])

    fetches = ordered.mapInPandas(replay, out_schema)
    counts = requests.groupBy(*k).agg(F.count(F.lit(1)).alias("requests"))
    return counts.join(fetches, k)


def _candidate_rows(pdf: pd.DataFrame, change: np.ndarray, group_cols: list[str], ttl: int) -> pd.DataFrame:
    t = pdf["_t"].to_numpy(dtype=np.int64)
    gid = np.cumsum(change)
    cand, exits, ns = _candidates_vectorised(t, gid, ttl)
    out = pdf.iloc[cand][group_cols].reset_index(drop=True)
    return out.assign(_cand=t[cand], _exit=exits, _n=ns)
