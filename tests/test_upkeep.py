"""Stored results that are brought up to date, and tables that appear together.

All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mdengine.operators import bom, exception_register, suppliers
from mdengine.plans import release, storage, upkeep
from mdengine.session import checkpoint_dir
from mdengine.sources.tables import TABLE_SCHEMAS
from mdengine.streaming import jobs as streams

from .test_hand_worked import DAY, material, table
from .test_planning_ownership import line, order

NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def base(spark) -> str:
    return f"{checkpoint_dir(spark)}/upkeep-{uuid.uuid4().hex}"


def as_set(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def raw_tables(spark, description: str) -> dict:
    one = {name: spark.createDataFrame([], TABLE_SCHEMAS[name]) for name in
           ("plant_material_view", "bom_header", "bom_item", "supplier_master", "inventory_balance")}
    return one | {"material_master": table(spark, "material_master", material("M", description=description))}


def test_readers_see_a_whole_release_while_another_runs(spark, base, monkeypatch):
    release.release_master_data(raw_tables(spark, "first"), base, DAY, NOW)
    seen = []

    def interrupted(edges, *args):
        seen.append(release.read_released(spark, base)["curate_materials"].first()["description"])
        raise RuntimeError("stopped halfway")
    with monkeypatch.context() as patched:
        patched.setattr(bom, "explode", interrupted)
        with pytest.raises(RuntimeError, match="halfway"):
            release.release_master_data(raw_tables(spark, "second"), base, DAY, NOW)
    tables = release.read_released(spark, base)
    assert seen == ["first"] and len(tables) == 11
    assert tables["curate_materials"].first()["description"] == "first"
    assert tables["bom_impact"].columns and tables["bom_impact"].isEmpty()
    manifest = release.release_master_data(raw_tables(spark, "second"), base, DAY, NOW)
    assert release.read_released(spark, base)["curate_materials"].first()["description"] == "second"
    assert {r.output_name: r.row_count for r in manifest.collect()}["curate_materials"] == 1


def test_nothing_is_published_if_the_raw_files_change(spark, base, monkeypatch):
    states = iter([{("a", 1, 1)}, {("a", 2, 2)}])
    monkeypatch.setattr(storage, "file_states", lambda *_: next(states))
    with pytest.raises(release.InputChanged):
        release.release_master_data(raw_tables(spark, "x"), base, DAY, NOW)
    assert release.read_released(spark, base) == {}


def test_the_register_follows_every_change(spark, base):
    def day(n):
        return dt.date(2024, 1, n)

    def run(mats, plants):
        mats = table(spark, "material_master", *mats)
        views = table(spark, "plant_material_view", *[{"material_id": p} for p in plants])
        updated = upkeep.update_exception_register(mats, views, base, DAY, NOW)
        anew = exception_register.open_and_resolved(exception_register.judged_versions(mats, views, DAY))
        assert as_set(updated) == as_set(anew)
        return {(r.rule_id, r.material_id, r.opened_on, r.resolved_on) for r in updated.collect()}
    good = {"description": "part", "uom": "EA", "mrp_controller": "P1", "lead_time_days": 3}
    blank, right = good | {"description": " "}, good
    versions = [material("M", changed=day(n), **v) for n, v in enumerate([blank, blank, right, blank], 1)]
    assert run(versions + versions[:1], ["M"]) == {("MAT-001", "M", day(1), day(3)), ("MAT-001", "M", day(4), None)}
    manifests = len(storage.committed_versions(spark, f"{base}/releases"))
    run(versions, ["M", "M"])
    assert len(storage.committed_versions(spark, f"{base}/releases")) == manifests
    # A new version resolves it, a deleted one joins two runs, and a lost plant view opens another.
    versions = [versions[0], versions[1], versions[3], material("M", changed=day(9), **right)]
    assert run(versions, ["M"]) == {("MAT-001", "M", day(1), day(9))}
    assert run(versions, []) == {("MAT-001", "M", day(1), day(9)), ("MAT-005", "M", day(1), None)}
    assert run([material("N", changed=day(1), **right)], ["N"]) == set()


def bom_tables(spark, rng: random.Random):
    names = [f"M{i}" for i in range(14)]
    heads, items = [], []
    for i, parent in enumerate(names[:10]):
        start, end = dt.date(2020, 1, 1), rng.choice([dt.date(2024, 6, 1), dt.date(9999, 12, 31)])
        heads.append({"bom_number": f"B{i}", "parent_material": parent, "bom_status": "ACTIVE", "valid_from": start, "valid_to": end})
        for n in range(rng.randint(1, 3)):
            items.append({"bom_number": f"B{i}", "item_number": n, "component_material": rng.choice(names[i + 1:]),
                          "quantity": rng.choice([Decimal("1.500"), None, Decimal("2.000")]), "is_phantom": "N"})
    heads.append({"bom_number": "B99", "parent_material": "M2", "bom_status": "ACTIVE", "valid_from": dt.date(2024, 7, 1),
                  "valid_to": dt.date(9999, 12, 31)})
    items.append({"bom_number": "B99", "item_number": 1, "component_material": "M13", "quantity": Decimal("4.000"), "is_phantom": "N"})
    return table(spark, "bom_header", *heads, heads[0]), table(spark, "bom_item", *items)


@pytest.mark.parametrize("seed", range(2))
def test_a_refreshed_explosion_equals_a_new_one(spark, base, seed):
    header, item = bom_tables(spark, random.Random(seed))
    early = dt.date(2023, 12, 31)
    full = {day: bom.explode(bom.effective_edges(header, item, day), 4) for day in (early, DAY)}
    upkeep.store_explosion(header, item, base, early, NOW, 4)
    assert as_set(upkeep.read_explosion(spark, base)) == as_set(full[early])
    changes = upkeep.refresh_explosion(header, item, base, DAY, NOW, 4).collect()
    assert as_set(upkeep.read_explosion(spark, base)) == as_set(full[DAY])
    total = {day: paths.agg(F.sum("extended_qty")).first()[0] for day, paths in full.items()}
    assert sum(r.qty_after - r.qty_before for r in changes) == total[DAY] - total[early]
    # Only roots with a changed path were exploded again, and going back works as well.
    paths = {day: {r: sorted(map(str, p.filter(F.col("root_material") == r).collect())) for r in {f"M{i}" for i in range(10)}}
             for day, p in full.items()}
    renewed = {r.root_material for r in release.read_released(spark, base)["renewed"].collect()}
    assert renewed == {r for r in paths[DAY] if paths[DAY][r] != paths[early][r]}
    upkeep.refresh_explosion(header, item, base, early, NOW, 4)
    assert as_set(upkeep.read_explosion(spark, base)) == as_set(full[early])


def test_corrections_in_any_order_and_a_restart_change_nothing(spark, base):
    rng, day = random.Random(4), lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    heads = table(spark, "purchase_order_header", order(1, "A"), order(1, "A"), order(2, "B", status=None), order(3, "A", status="CANCELLED"))
    lines = [line(rng.choice([1, 1, 2, 3, 4]), item=rng.randint(1, 4), promised=day(rng.randint(0, 70)),
                  actual=rng.choice([None, day(rng.randint(0, 70))])) for _ in range(30)]
    standing = {}
    for row in lines:
        key, rank = (row["po_number"], row["line_number"]), (row["actual_delivery_date"] or dt.date.min, row["promised_delivery_date"])
        standing[key] = max(standing.get(key, rank), rank)
    want = {}
    for (po, _), (actual, promised) in standing.items():
        if po in (1, 2):
            counts = want.setdefault(("AB"[po - 1], promised.replace(day=1)), [0, 0, 0])
            for i, holds in enumerate((True, actual > dt.date.min, dt.date.min < actual <= promised)):
                counts[i] += holds
    for attempt in range(2):
        folder = f"{base}/{attempt}"
        rng.shuffle(lines)
        for part in (lines[:11], lines[11:12], lines[12:] + lines[:3]):
            table(spark, "purchase_order_line", *part).coalesce(1).write.mode("append").parquet(f"{folder}/lines")
            streams.start_delivery_trend_stream(spark, f"{folder}/lines", heads, f"{folder}/figures", f"{folder}/checkpoint")
        got = streams.read_delivery_trends(spark, f"{folder}/figures").collect()
        assert {(r.supplier_id, r.month): [r.lines, r.delivered, r.on_time] for r in got} == want
        assert all(r.otd_pct is None or abs(float(r.otd_pct) - 100 * r.on_time / r.delivered) <= 0.05 for r in got)
    assert streams.read_delivery_trends(spark, f"{base}/nothing").isEmpty()


def test_lines_of_many_small_deliveries_are_found_again(spark, base, monkeypatch):
    """Stored lines are gathered now and then; none is lost or counted twice, and none stays in memory."""
    monkeypatch.setattr(streams, "WHOLE_EVERY", 2)
    heads = table(spark, "purchase_order_header", order(1, "A"))
    for n in range(7):
        # Item 9 comes each time, delivered a month later than before; the others come once.
        rows = [line(1, item=n, promised=dt.date(2024, 1, 5)), line(1, item=9, promised=dt.date(2024, n + 1, 5), actual=dt.date(2024, n + 1, 9))]
        table(spark, "purchase_order_line", *rows).coalesce(1).write.mode("append").parquet(f"{base}/lines")
        query = streams.start_delivery_trend_stream(spark, f"{base}/lines", heads, f"{base}/figures", f"{base}/checkpoint")
        assert query.lastProgress["stateOperators"] == []
        got = {r.month: (r.lines, r.delivered, r.on_time) for r in streams.read_delivery_trends(spark, f"{base}/figures").collect()}
        assert got == ({dt.date(2024, 1, 1): (n + 1, 0, 0), dt.date(2024, n + 1, 1): (1, 1, 0)} if n
                       else {dt.date(2024, 1, 1): (2, 1, 0)})


def test_names_two_letters_apart_are_found_and_numbered_ones_are_not(spark):
    rng = random.Random(9)
    syllables = ["BRA", "VIA", "TON", "MEC", "ORI", "STA", "LUX", "DEN", "KOR", "PLA"]
    words = lambda: " ".join("".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(2)) + " LTD"
    names = sorted({words() for _ in range(120)})

    def misspelled(name):
        for _ in range(2):
            at = rng.randrange(len(name) - 4)
            name = rng.choice([name[:at] + "Q" + name[at + 1:], name[:at] + "Q" + name[at:], name[:at] + name[at + 1:]])
        return name
    planted = {tuple(sorted((n, suppliers_name))) for n in names if (suppliers_name := misspelled(n)) != n and "  " not in suppliers_name
               and suppliers_name == suppliers_name.strip()}
    rows = [{"sup_id": f"{i}", "sup_name": n, "country": "US", "tax_id": None} for i, n in enumerate(
        sorted({n for pair in planted for n in pair}) + [f"NORTH STEEL WORKS {i}" for i in range(100, 130)])]
    keyed = suppliers.with_match_keys(spark.createDataFrame(rows, "sup_id string, sup_name string, country string, tax_id string"))
    found = {tuple(sorted((r.name_a, r.name_b))) for r in suppliers.fuzzy_name_pairs(keyed).collect()}
    assert len(planted) > 80 and len(planted & found) >= 0.9 * len(planted)
    assert not any("NORTH" in name for pair in found for name in pair)
