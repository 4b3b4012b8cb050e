"""Stretches of time in which values were known, and looking them up again."""

import random

from pyspark.sql import functions as F

from panelforge.operators.history import join_known, known_at, value_history

PULLS = ["2024-01-01_00-00-00", "2024-02-01_00-00-00", "2024-03-01_00-00-00", "2024-04-01_00-00-00"]


def test_past_states_can_be_rebuilt(spark):
    draw = random.Random(1)
    records = [(pull, draw.choice("abc"), 2020.0, draw.choice([None, float("nan"), 1.0, 2.0]), draw.choice([-0.0, 0.0]))
               for pull in PULLS for _ in range(5)]
    records += [(PULLS[0], None, 2020.0, 1.0, 1.0), (PULLS[0], "d", 2021.0, 1.0, 1.0)]
    table = spark.createDataFrame(records, "pull_id string, gvkey string, fyear double, at double, ib double")
    written = spark.createDataFrame([(pull, 2020) for pull in PULLS if pull != PULLS[1]], "pull_id string, fyear int")
    history = value_history(table.union(table), written, ["at", "ib"]).cache()
    for pull in (PULLS[0], *PULLS[2:]):
        held = {}
        for name, firm, year, at, ib in records:
            if name == pull and firm and year == 2020:
                for item, value in (("at", at), ("ib", ib)):
                    if value is not None and value == value:
                        held.setdefault((firm, item), set()).add(value)
        state = {(r.gvkey, r.item): set(r.item_values) for r in known_at(history, pull).collect()}
        assert state == held
    assert history.where("item = 'ib' AND size(item_values) > 1").count() == 0


def test_values_known_at_the_time_of_each_row(spark):
    history = spark.createDataFrame([("a", 2020, "at", PULLS[0], PULLS[2], [1.0]), ("a", 2020, "at", PULLS[2], None, [2.0])],
                                    "gvkey string, fyear int, item string, known_from string, known_until string, "
                                    "item_values array<double>")
    asked = spark.createDataFrame([("a", 2020, t) for t in ("2023-12-31", "2024-01-02", PULLS[2], "2030")] + [("b", 2020, "2030")],
                                  "gvkey string, fyear int, time string")
    found = {(r.gvkey, r.time): r.value for r in join_known(asked, history, "time").select(
        "gvkey", "time", F.get("item_values", F.lit(0)).alias("value")).collect()}
    assert found == {("a", "2023-12-31"): None, ("a", "2024-01-02"): 1.0, ("a", PULLS[2]): 2.0, ("a", "2030"): 2.0,
                     ("b", "2030"): None}
