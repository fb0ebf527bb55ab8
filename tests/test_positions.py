"""Position fold: rule cases, a brute-force decimal loop, and its laws."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from ledgerlake.schemas import SCHEMAS
from ledgerlake.session import new_work_dir
from ledgerlake.sources.tables import read_table

D = Decimal


def ledger(spark, trades):
    """trades: (txid, side 'B'/'S', qty text, price text[, portfolio, asset])."""
    rows = []
    for t in trades:
        tx, side, q, p = t[:4]
        pid, aid = (t[4], t[5]) if len(t) > 4 else (1, 1)
        rows.append((tx, None, pid, aid, 1 if side == "B" else (2 if side == "S" else 9),
                     D(q), D(p), None))
    return spark.createDataFrame(rows, SCHEMAS["trade_ledger"])


def brute_force(rows, opening=None, dust=D("0.0001")):
    """Plain decimal loop over (txid, pid, aid, type, q, p) rows."""
    state = dict(opening or {})
    seen = set()
    for tx, pid, aid, typ, q, p in sorted(rows, key=lambda r: r[0]):
        if tx in seen:
            continue
        seen.add(tx)
        k = (pid, aid)
        if q is None or q <= 0 or typ not in (1, 2):
            continue
        if typ == 1:
            if k not in state:
                state[k] = (q, p)
            else:
                qq, a = state[k]
                state[k] = (qq + q, ((qq * a + q * p) / (qq + q)).quantize(D("0.01"), ROUND_HALF_UP))
        elif k in state:
            qq, a = state[k]
            if q > qq:
                continue
            if qq - q <= dust:
                del state[k]
            else:
                state[k] = (qq - q, a)
    return state


def positions_of(df):
    return {(r.portfolio_id, r.asset_id): (r.quantity, r.average_buy_price) for r in df.collect()}


CASES = [
    ("weighted average", [(1, "B", "10", "100"), (2, "B", "10", "200")], ("20", "150.00")),
    ("average of all buys is wrong", [(1, "B", "10", "100"), (2, "S", "5", "0"), (3, "B", "5", "200")],
     ("10", "150.00")),
    ("closing resets the cost", [(1, "B", "10", "100"), (2, "S", "10", "0"), (3, "B", "1", "50")],
     ("1", "50.00")),
    ("oversell refused", [(1, "B", "10", "100"), (2, "S", "11", "0")], ("10", "100.00")),
    ("sell without position", [(1, "S", "5", "0"), (2, "B", "2", "10")], ("2", "10.00")),
    ("dust bound inclusive", [(1, "B", "1", "10"), (2, "S", "0.9999", "0")], None),
    ("just above dust", [(1, "B", "1", "10"), (2, "S", "0.9998", "0")], ("0.0002", "10.00")),
    ("round every step", [(1, "B", "1", "10.00"), (2, "B", "1", "10.01"), (3, "B", "1", "10.00")],
     ("3", "10.01")),
    ("no double rounding", [(1, "B", "1000.0001", "10.00"), (2, "B", "1000", "10.01")],
     ("2000.0001", "10.00")),
    ("ids, not file order", [(3, "B", "1", "30"), (1, "B", "1", "10"), (2, "S", "1", "0")],
     ("1", "30.00")),
    ("skipped rows", [(1, "B", "0", "10"), (2, "X", "5", "10"), (3, "B", "-1", "10"), (4, "B", "2", "7")],
     ("2", "7.00")),
]


trade = st.tuples(st.sampled_from([1, 2]), st.integers(1, 3),
                  st.integers(1, 4), st.integers(1, 50_000), st.integers(0, 100_000))


def test_incremental_update_writes_only_what_its_trades_touch(spark, small):
    from ledgerlake.plans.snapshots import incremental_update
    from ledgerlake.session import new_work_dir
    from ledgerlake.sources.keyed import latest_version
    from ledgerlake.sources.tables import read_tables

    t = read_tables(spark, small, ["holdings", "trade_ledger", "assets", "portfolios"])
    store, ids = new_work_dir(spark, "test_small_change"), [r[0] for r in t["trade_ledger"].select("transaction_id").distinct()
                                                           .orderBy(F.desc("transaction_id")).limit(5).collect()]
    for upto in (min(ids) - 1, max(ids)):
        out = incremental_update(spark, t["holdings"], t["trade_ledger"].where(F.col("transaction_id") <= upto), t["assets"],
                                 t["portfolios"], store)
    newest = latest_version(spark, f"{store}/log")[1]["positions"][-1]
    assert newest["rows"] <= 5   # one row for each position traded since
    whole = incremental_update(spark, t["holdings"], t["trade_ledger"], t["assets"], t["portfolios"], new_work_dir(spark, "test_whole"))
    assert sorted(map(tuple, out.select("portfolio_id", "total_value").collect()), key=str) == sorted(
        map(tuple, whole.select("portfolio_id", "total_value").collect()), key=str)
    assert out.where("touched").count() <= 5


def brute_force_outcomes(rows):
    """Outcome and after-state of every distinct transaction, by a decimal loop."""
    state, seen, out = {}, set(), {}
    for tx, pid, aid, typ, q, p in sorted(rows, key=lambda r: r[0]):
        if tx in seen:
            continue
        seen.add(tx)
        k = (pid, aid)
        if q is None or q <= 0 or typ not in (1, 2):
            outcome = "SKIPPED"
        elif typ == 1:
            if k not in state:
                state[k], outcome = (q, p), "OPENED"
            else:
                qq, a = state[k]
                state[k] = (qq + q, ((qq * a + q * p) / (qq + q)).quantize(D("0.01"), ROUND_HALF_UP))
                outcome = "ADDED"
        elif k not in state:
            outcome = "NO_POSITION"
        elif q > state[k][0]:
            outcome = "OVERSELL"
        elif state[k][0] - q <= D("0.0001"):
            del state[k]
            outcome = "CLOSED"
        else:
            state[k], outcome = (state[k][0] - q, state[k][1]), "REDUCED"
        after = state.get(k)
        out[tx] = (pid, aid, outcome, after[0] if after else None, after[1] if after else None)
    return out


opening_row = st.tuples(st.integers(1, 3), st.integers(1, 4), st.integers(0, 30_000),
                        st.integers(1, 100_000))


def test_realized_pnl_equals_a_plain_loop(spark, odd):
    from decimal import ROUND_HALF_UP

    from ledgerlake.plans.positions import realized_pnl
    from ledgerlake.sources.tables import read_table

    held = {(r.portfolio_id, r.asset_id): (r.quantity, r.average_buy_price)
            for r in read_table(spark, odd, "holdings").collect()}
    trades = {r.transaction_id: r for r in read_table(spark, odd, "trade_ledger").collect()}
    sales = {}
    for _, r in sorted(trades.items()):
        key, q, p = (r.portfolio_id, r.asset_id), r.quantity, r.price_per_unit
        have, paid = held.get(key, (None, None))
        if q <= 0 or r.type_id not in (1, 2):
            continue
        if r.type_id == 1:
            held[key] = (q, p) if have is None else (
                have + q, ((have * paid + q * p) / (have + q)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        elif have is not None and q <= have:
            n, sold, proceeds, cost = sales.get(key, (0, 0, 0, 0))
            sales[key] = n + 1, sold + q, proceeds + q * p, cost + q * paid
            held[key] = (have - q, paid)
            if have - q <= Decimal("0.0001"):
                del held[key]
    found = {(r.portfolio_id, r.asset_id): tuple(r)[2:] for r in realized_pnl(spark, odd).collect()}
    assert found and found == {key: (n, sold, proceeds, cost, proceeds - cost, held.get(key, (0,))[0])
                               for key, (n, sold, proceeds, cost) in sales.items()}
