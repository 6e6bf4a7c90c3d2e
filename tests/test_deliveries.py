"""The set-based delivery loader against a row-by-row, delivery-by-delivery replay."""

import datetime as dt
import random
from pathlib import Path

from pyspark.sql import functions as F

from lodgeflow.operators.deliveries import Parent, Rule, TableLoad, apply_deliveries, not_null
from lodgeflow.plans.reconcile import _fates


def _specs():
    parent = TableLoad("parents", "p_code", "p_id", ["p_code", "label"],
                       rules=[*not_null("p_code", "label")])
    child = TableLoad("children", "c_code", "c_id", ["c_code", "p_code", "amount"],
                      parents=[Parent("p_code", "parents", "p_code")],
                      rules=[*not_null("c_code", "amount"),
                             Rule("range:amount", F.col("amount") >= 0)])
    return parent, child

DAYS = [dt.date(2020, m, 3) for m in range(1, 7)]


def _random_rows(seed: int):
    rnd = random.Random(seed)
    parents, children = [], []
    for _ in range(40):
        parents.append((rnd.choice(DAYS), rnd.choice(["P1", "P2", "P3", "P4", None]),
                        rnd.choice(["a", "b", None])))
    for _ in range(120):
        children.append((rnd.choice(DAYS), rnd.choice(["C1", "C2", "C3", "C4", "C5", None]),
                         rnd.choice(["P1", "P2", "P3", "P4", "P9", None]),
                         rnd.choice([0, 1, 2, -1, None])))
    return parents, children


def _replay(parents, children):
    """Apply deliveries one by one, exactly as the rules read."""
    ptab, ctab, pids, cids = {}, {}, {}, {}
    quarantined = 0
    for day in DAYS:
        def batch(rows, ok, key):
            nonlocal quarantined
            good = [r for r in rows if ok(r)]
            quarantined += len(rows) - len(good)
            distinct = {}
            for r in set(good):
                distinct.setdefault(key(r), set()).add(r)
            for k, rs in distinct.items():
                if len(rs) > 1:
                    quarantined += sum(1 for r in good if key(r) == k)
            return {k: next(iter(rs)) for k, rs in distinct.items() if len(rs) == 1}

        pb = batch([(c, lbl) for d, c, lbl in parents if d == day],
                   lambda r: r[0] is not None and r[1] is not None, lambda r: r[0])
        for code in sorted(k for k in pb if k not in ptab):
            pids[code] = len(pids) + 1
        ptab.update(pb)
        resolved = [(c, p, a) for d, c, p, a in children if d == day and p in ptab]
        cb = batch(resolved, lambda r: r[0] is not None and r[2] is not None and r[2] >= 0,
                   lambda r: r[0])
        for code in sorted(k for k in cb if k not in ctab):
            cids[code] = len(cids) + 1
        ctab.update(cb)
    return ({(pids[k], *v) for k, v in ptab.items()},
            {(cids[k], *v) for k, v in ctab.items()}, quarantined)


def _frames(spark, parents, children):
    p = spark.createDataFrame(parents, "feed_date date, p_code string, label string")
    c = spark.createDataFrame(children, "feed_date date, c_code string, p_code string, amount int")
    return p, c


def _load(spark, p, c, location, previous=None):
    parent, child = _specs()
    po = apply_deliveries(parent, p, {}, previous and previous[0], f"{location}/p")
    co = apply_deliveries(child, c, {"parents": po.loaded()}, previous and previous[1],
                          f"{location}/c")
    return po, co


def test_set_based_load_equals_sequential_replay(spark, scratch):
    for seed in range(3):
        parents, children = _random_rows(seed)
        p, c = _frames(spark, parents, children)
        po, co = _load(spark, p, c, f"{scratch}/{seed}")
        want_p, want_c, want_q = _replay(parents, children)
        assert {tuple(r) for r in po.table.collect()} == want_p
        assert {tuple(r) for r in co.table.collect()} == want_c
        assert po.quarantine.count() + co.quarantine.count() == want_q


def test_loading_in_two_runs_gives_the_same_tables_and_ids(spark, scratch):
    parents, children = _random_rows(7)
    p, c = _frames(spark, parents, children)
    whole = _load(spark, p, c, f"{scratch}/whole")
    cut = F.lit(DAYS[2])
    first = _load(spark, p.filter(F.col("feed_date") <= cut), c.filter(F.col("feed_date") <= cut),
                  f"{scratch}/first")
    second = _load(spark, p.filter(F.col("feed_date") > cut), c.filter(F.col("feed_date") > cut),
                   f"{scratch}/second", (first[0].table, first[1].table))
    for a, b in zip(whole, second):
        assert sorted(a.table.collect()) == sorted(b.table.collect())
    # Ids given by the first run never change.
    before = {r.c_code: r.c_id for r in first[1].table.collect()}
    after = {r.c_code: r.c_id for r in second[1].table.collect()}
    assert all(after[k] == v for k, v in before.items())


def test_a_small_delivery_writes_untouched_rows_only_once(spark, scratch):
    # Made-up rows: of 50 codes the second delivery changes one, resends one and adds one.
    parent, _ = _specs()
    kind = "feed_date date, p_code string, label string"
    first = apply_deliveries(parent, spark.createDataFrame([(DAYS[0], f"P{k}", "a") for k in range(50)], kind), {}, None, f"{scratch}/first")
    later = spark.createDataFrame([(DAYS[1], "P1", "b"), (DAYS[1], "P2", "a"), (DAYS[1], "Q", "c")], kind)
    second = apply_deliveries(parent, later, {}, first.table, f"{scratch}/second")
    assert {r.code: r.change for r in second.changes.collect()} == {"P1": "updated", "P2": "unchanged", "Q": "inserted"}
    labels = {r.p_code: r.label for r in second.table.collect()}
    assert labels == {f"P{k}": "a" for k in range(50)} | {"P1": "b", "Q": "c"}
    written = {f.parent for f in Path(f"{scratch}/second".removeprefix("file:")).rglob("*.parquet")}
    rows = {folder.name: spark.read.parquet(str(folder)).count() for folder in written}
    assert rows.pop("table") == 51 and rows and max(rows.values()) <= 3


def test_a_first_load_stores_each_row_twice_at_most(spark, scratch):
    # Made-up rows: 50 codes, and three equal rows without a code, which are set aside.
    parent, _ = _specs()
    rows = [(DAYS[0], f"P{k}", "a") for k in range(50)] + [(DAYS[0], None, "a")] * 3
    first = apply_deliveries(parent, spark.createDataFrame(rows, "feed_date date, p_code string, label string"), {}, None, scratch)
    assert [(r.code, r.rule) for r in first.quarantine.collect()] == [(None, "not_null:p_code")] * 3
    assert first.table.count() == first.loaded().count() == 50
    files = Path(scratch.removeprefix("file:")).rglob("*.parquet")
    assert spark.read.schema("p_code string").parquet(*map(str, files)).filter("p_code is not null").count() <= 2 * 50


def test_latest_delivery_sets_nulls_and_unresolved_rows_are_reported(spark, scratch):
    # Made-up rows: C1 is replaced by a row whose parent arrives one delivery late.
    p = spark.createDataFrame([(DAYS[0], "P1", "a"), (DAYS[2], "P2", "b")],
                              "feed_date date, p_code string, label string")
    c = spark.createDataFrame([(DAYS[0], "C1", "P1", 5), (DAYS[1], "C1", "P2", 6),
                               (DAYS[2], "C1", "P1", 7), (DAYS[2], "C2", "P1", 1),
                               (DAYS[2], "C2", "P1", 2)],
                              "feed_date date, c_code string, p_code string, amount int")
    po, co = _load(spark, p, c, scratch)
    assert [tuple(r) for r in co.table.collect()] == [(1, "C1", "P1", 7)]
    assert [(r.code, r.missing_column) for r in co.unresolved.collect()] == [("C1", "p_code")]
    assert sorted(r.reason for r in co.quarantine.collect()) == ["conflict", "conflict"]


def test_the_load_notes_the_fate_of_every_row(spark, scratch):
    # Made-up rows: C1 is resent once, then replaced; C2 contradicts itself; C3 has no parent.
    p = spark.createDataFrame([(DAYS[0], "P1", "a")], "feed_date date, p_code string, label string")
    c = spark.createDataFrame([(DAYS[0], "C1", "P1", 5), (DAYS[0], "C1", "P1", 5), (DAYS[1], "C1", "P1", 6),
                               (DAYS[1], "C2", "P1", 1), (DAYS[1], "C2", "P1", 2), (DAYS[1], "C2", "P1", 2),
                               (DAYS[1], "C3", "P9", 1)], "feed_date date, c_code string, p_code string, amount int")
    _, co = _load(spark, p, c, scratch)
    fates = {tuple(r) for part in _fates(co, "children") for r in part.collect()}
    assert fates == {("children", DAYS[0], "superseded", 2), ("children", DAYS[1], "current", 1),
                     ("children", DAYS[1], "quarantined", 3), ("children", DAYS[1], "unresolved", 1)}
