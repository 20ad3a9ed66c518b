"""End-to-end CLI tests, from CSV ingestion to the dashboard datasets."""

import uuid

import pytest

from lanewise import cli
from lanewise.queries.catalog import all_queries
from lanewise.sources.csv_files import HEADER
from tests import samples
from tests.samples import csv_line, make_learnable_readings

READINGS = make_learnable_readings(300)


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    return tmp_path_factory.mktemp("cli")


@pytest.fixture(scope="module")
def run(spark, home):
    """Return a CLI runner that expands ``~/`` to the test directory and asserts the exit status."""

    def run_command(line, status=0):
        assert cli.main(line.replace("~/", f"{home}/").split(), spark) == status

    return run_command


@pytest.fixture(scope="module")
def count(spark, home):
    return lambda name: spark.read.parquet(str(home / name)).count()


@pytest.fixture(scope="module", autouse=True)
def system(run, home):
    (home / "csv").mkdir()
    (home / "csv/export.csv").write_text(
        "\n".join([HEADER, *map(csv_line, READINGS), "junk"])
    )
    run("ingest --csv ~/csv --table ~/table --quarantine ~/bad-lines")
    run("train --table ~/table --model ~/model")
    run("publish --table ~/table --topic ~/topic")


def test_serves_to_jdbc_and_builds_dashboard(spark, run, count, home):
    # Dummy credentials.
    (home / "login").write_text("# for the test\nuser=app\npassword=a=b\n")
    serving_args = (
        f"--serving jdbc:derby:memory:{uuid.uuid4().hex};create=true "
        "--serving-name served --credentials ~/login"
    )
    for _ in range(2):
        run(
            f"serve --model ~/model --topic ~/topic {serving_args} --quarantine ~/q --checkpoint ~/c1"
        )
    filter_args = "--condition Low --last-day 2024-02-01 --threshold -1"
    run(f"dashboard {serving_args} --output ~/panels {filter_args} --save ~/kpis")
    kpis = spark.read.parquet(str(home / "kpis")).first()
    assert (kpis.n_records, kpis.n_in_range, kpis.n_above) == (300, 72, 300)
    assert kpis.n_for_condition == sum(
        row["traffic_condition"] == "Low" for row in READINGS
    )
    assert count("panels/filter_choices") == 3 and count("bad-lines") == 1


def test_scores_appends_deduplicates_and_rescores_serving_data(run, count):
    run(
        "score --table ~/table --model ~/model --output ~/scored --quarantine ~/undated"
    )
    for load_id in ("a", "b", "b"):
        run(
            f"append --rows ~/scored --serving ~/served --quarantine ~/overlong --load-id {load_id}"
        )
    run("remove-copies --serving ~/served --output ~/cleaned")
    run("rescore --serving ~/cleaned --model ~/model --output ~/rescored")
    assert [count(name) for name in ("served", "cleaned", "rescored")] == [
        600,
        300,
        300,
    ]


def test_streams_csv_then_merges_export_and_overwrites_partitions(
    spark, run, count, home
):
    samples.make_observations_df(
        spark, make_learnable_readings(310)[290:]
    ).write.parquet(str(home / "export"))
    run("watch --csv ~/csv --table ~/watched --quarantine ~/junk --checkpoint ~/c2")
    run("merge --table ~/watched --export ~/export --quarantine ~/unplaced")
    assert count("watched") == 310
    run("replace-days --table ~/watched --export ~/export --quarantine ~/unplaced")
    assert count("watched") == sum(row["ts"].day < 3 for row in READINGS) + 20


def test_profiles_infers_types_validates_and_compacts(run, count):
    run("profile --csv ~/csv --save ~/profile")
    run("infer-types --csv ~/csv --save ~/types")
    run("validate --table ~/table --output ~/passed --quarantine ~/failed")
    run("compact --table ~/table --save ~/layout")
    assert [count(name) for name in ("profile", "types", "layout")] == [15, 0, 3]
    assert (
        300 - count("passed")
        == count("failed")
        == sum(not row["weather_condition"] for row in READINGS)
    )


def test_compares_feature_sets(spark, run, home):
    feature_args = "--features vehicle_count,road_occupancy_percent: --features :weather_condition,is_weekend"
    run(f"compare-features --table ~/table {feature_args} --save ~/sets")
    scores = spark.read.parquet(str(home / "sets")).orderBy("set_no").collect()
    assert [(score.n_features, score.is_best) for score in scores] == [
        (2, True),
        (5, False),
    ]


def test_applies_retention_and_forwards_scored_rows(run, count):
    run("ingest --csv ~/csv --table ~/ageing --quarantine ~/q3")
    run("retire --table ~/ageing --history ~/history --keep-from 2024-02-02")
    run("score --table ~/ageing --model ~/model --output ~/recent --quarantine ~/q4")
    run(
        "forward --rows ~/recent --serving ~/forwarded --quarantine ~/q5 --checkpoint ~/c5"
    )
    assert [count(name) for name in ("history", "ageing", "forwarded")] == [
        12,
        228,
        228,
    ]


def test_consumes_topic_and_snapshots_live_table(run, count):
    run(
        "follow --job latest-per-location --topic ~/topic --output ~/latest --checkpoint ~/c3"
    )
    run("snapshot --live-table ~/latest --save ~/map")
    assert count("map") == 1


def test_query_prints_result(run, tiny_data, capsys):
    run(f"query --name condition_distribution --data {tiny_data}")
    assert "row_share" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        "ingest --csv ~/missing --table ~/table --quarantine ~/q2",
        "train --table ~/missing --model ~/model",
        "publish --table ~/missing --topic ~/topic",
        "serve --model ~/missing --topic ~/topic --serving ~/s --quarantine ~/q2 --checkpoint ~/c4",
        "run-all --csv ~/missing --output ~/all",
    ],
)
def test_failed_job_exits_with_1_and_leaves_table_unchanged(run, count, line):
    run(line, status=1)
    assert count("table") == 300


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in all_queries().values())
