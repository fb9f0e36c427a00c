import random
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.builders import rows, make_tick, make_ticks_df
from tickframe.futures import queries
from tickframe.futures.volumes import volume_rollup
from tickframe.operators.rollups import roll_up, roll_up_percentiles
from tickframe.sources.tables import from_rows


def test_roll_up_distinguishes_subtotals_from_null_keys(spark):
    records = [(*keys, n) for n, keys in enumerate(product(["x", None], repeat=3))]
    df = from_rows(spark, records, "a string, b string, c string, n long")
    levels = {
        "ab": {"b": ["a", "b"], "a": ["a"], "top": []},
        "cs": {"c": ["c"], "top": []},
    }
    expected = Counter()
    for (*keys, n), ab_level, cs_level in product(records, *levels.values()):
        group_cols = levels["ab"][ab_level] + levels["cs"][cs_level]
        expected[
            ab_level,
            cs_level,
            *(v if k in group_cols else None for k, v in zip("abc", keys)),
        ] += n
    result = (
        roll_up(df, levels, F.sum("n").alias("n")).select("ab", "cs", *"abcn").collect()
    )
    assert len(result) == len(expected) and {row[:5]: row.n for row in result} == dict(
        expected
    )
    with pytest.raises(ValueError, match="same columns"):
        roll_up(df, {"level": {"one": ["a"], "other": ["a"]}}, count("*"))


def test_percentiles_match_sorted_reference_at_every_level(spark, whole_or_cut):
    rng, keys = random.Random(1), ["x", "y", None]
    values = [*(rng.randrange(-200, 200) / 4 for _ in range(400)), *[7.0] * 200, None]
    records = [(rng.choice(keys), rng.choice(keys), n) for n in values] + [
        ("z", "z", None)
    ]
    df = from_rows(spark, records, "a string, b string, n double")
    levels = {"by_a": {"a": ["a"], "top": []}, "by_b": {"b": ["b"], "top": []}}
    percentiles = {"least": 0, "p25": 25, "p50": 50, "p99": 99, "most": 100}
    groups = defaultdict(list)
    for (a, b, n), by_a, by_b in product(records, *levels.values()):
        if n is not None:
            groups[
                by_a, by_b, a if by_a == "a" else None, b if by_b == "b" else None
            ].append(n)

    result = roll_up_percentiles(df, levels, "n", percentiles).collect()
    assert Counter(row[:4] for row in result) == Counter(groups.keys())
    for row in result:
        group = sorted(groups[row[:4]])
        expected = (
            group[max(len(group) * pct - 1, 0) // 100] for pct in percentiles.values()
        )
        assert row[4:] == (
            len(group),
            pytest.approx(sum(group) / len(group)),
            *expected,
        )
    assert roll_up_percentiles(df.limit(0), levels, "n", percentiles).isEmpty()


def test_volume_rollup_uses_iso_weeks_and_share_of_parent_total(spark):
    sunday = date(2017, 1, 1)
    monday = date(2017, 1, 2)
    volumes = [
        ("rb1", sunday, 30),
        ("rb1", sunday, 10),
        ("rb2", sunday, 10),
        ("cu1", sunday, 60),
    ]
    volumes += [("rb1", monday, None)]
    ticks_df = make_ticks_df(
        spark, [make_tick(0, s, file_date=day, volume=v) for s, day, v in volumes]
    )
    totals_df = volume_rollup(ticks_df).filter(
        "name IN ('rb1', 'rb', 'all') AND length(period) < 10"
    )
    assert rows(
        totals_df, "period", "name", "ticks", "contracts", "days", "lots", "lots_share"
    ) == [
        ("2016-W52", "all", 4, 3, 1, 100, None),
        ("2016-W52", "rb", 3, 2, 1, 40, 0.4),
        ("2016-W52", "rb1", 2, 1, 1, 30, 0.75),
        ("2017-W01", "all", 1, 1, 1, 0, None),
        ("2017-W01", "rb", 1, 1, 1, 0, None),
        ("2017-W01", "rb1", 1, 1, 1, 0, None),
        ("all", "all", 5, 3, 2, 100, None),
        ("all", "rb", 4, 2, 2, 40, 0.4),
        ("all", "rb1", 3, 1, 2, 30, 0.75),
    ]
    assert volume_rollup(ticks_df.limit(0)).isEmpty()


def test_volume_rollup_uses_one_scan_and_no_joins(spark, tables, capsys):
    queries.volume_rollup(spark, tables).explain()
    assert re.findall("FileScan|Join", capsys.readouterr().out) == ["FileScan"]
