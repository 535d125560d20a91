"""The command-line runner runs a named analysis over a folder of tables."""

from __future__ import annotations

import pytest

from tessera.__main__ import main
from tessera.plans import flights


def test_runner_writes_the_whole_result(spark, sf001, scratch):
    main(["flights.flights_worst_routes", sf001, "--out", f"{scratch}/worst"])
    written = spark.read.parquet(f"{scratch}/worst")
    expected = flights.flights_worst_routes(spark, sf001)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))


def test_runner_shows_rows(spark, sf001, capsys):
    main(["candy.candy_mean", sf001.replace("sf0.01", "sf0.001")])
    assert "avg_count" in capsys.readouterr().out


@pytest.mark.parametrize("name", ["nothing", "flights._flights", "os.system", "flights.no_such_query"])
def test_runner_rejects_unknown_names(name):
    with pytest.raises(SystemExit):
        main([name, "/nowhere"])
