"""Successions on made-up firms: chains, ties, and a name that very many firms share."""

import random

from pyspark.sql import functions as F

from panelforge.operators.successions import name_parts, name_pieces, similar_names, successions


def test_chains_and_ties(spark):
    rows = [("1", 2015, "Nordlicht Stahlwerke Hamburg"), ("1", 2016, "NORDLICHT-Stahlwerke, Hamburg."),
            ("2", 2017, "nordlicht (stahlwerke) hamburg"), (" 2", 2018, "Nordlicht Stahlwerke Hamburg AG"),
            ("3 ", 2019, "Nordlicht  Stahlwerke Hamburg AG"), ("4", 2019, "Nordlicht"),
            ("5", 2020, "Zeta"), ("6", 2021, "Eta"), ("7", 2015, "Müller Stahl"), ("8", 2016, "Muller Stahl"),
            (None, 2021, "Zeta"), ("9", 2021, "!!"), ("10", 2015, None), ("11", 2021, "Zeta"), ("12", 2021, "ZETA")]
    rows += [(f"x{i}", 2015 + i % 3, "Holding") for i in range(3000)]
    found = {r.gvkey: (r.predecessor, r.first_gvkey) for r in successions(
        spark.createDataFrame(rows, "gvkey string, fyear int, conm string")).collect()}
    assert len(found) == 12 + 3000
    assert [found[i] for i in "1234"] == [(None, "1"), ("1", "1"), ("2", "1"), (None, "4")]
    assert all(found[i] == (None, i) for i in ("5", "6", "7", "8", "9", "10", "11", "12", "x0", "x2999"))


def test_few_names_are_compared_and_no_similar_one_is_missed(spark):
    chance = random.Random(5)
    ends = ["sa", "co ltd", "maschinenbau ag", "beteiligungen und verwaltung für anlagen gmbh"]
    names = sorted({f" {''.join(chance.choices(['ka', 'ströl', 'mar', 'ñe', 'vi', 'tek'], k=3))} {chance.choice(ends)} "
                    for _ in range(700)})
    pieces = {name: {name[i:i + 3] for i in range(len(name) - 2)} for name in names}
    table = name_pieces(spark.createDataFrame([(name,) for name in names], "name string")).cache()
    there = table.withColumn("other", F.col("name"))
    for least in (0.8, 0.9):
        found = {(r.name, r.other): r.similarity for r in similar_names(table, there, least, F.lit(True)).collect()
                 if r.similarity >= least}
        alike = {(a, b): len(pieces[a] & pieces[b]) / len(pieces[a] | pieces[b]) for a in names for b in names}
        assert found == {pair: share for pair, share in alike.items() if share >= least}
    short = table.where(F.length("name") < 30)
    parts = name_parts(short, "pieces", 0.9).select("name", "ways", "part")
    compared = parts.join(parts.withColumnRenamed("name", "other"), ["ways", "part"]).select("name", "other").distinct()
    assert compared.count() < short.count() ** 2 / 10
