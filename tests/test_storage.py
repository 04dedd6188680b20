"""Test read consistency and failure handling for versioned tables, commit logs and scratch space."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from haulhouse.operators.merge import merge
from haulhouse.plans.gold.key_map import SurrogateKeyMap
from haulhouse.sources import versioned
from haulhouse.sources.ledger import CommitLog
from haulhouse.sources.scratch import ScratchSpace
from haulhouse.sources.versioned import VersionedTable
from tests.helpers import assert_rows_equal, table


@pytest.fixture
def people(spark, tmp_path):
    columns = {"key": "bigint", "id": "int", "name": "string"}
    return VersionedTable(
        spark, str(tmp_path / "people"), columns, ["key"], surrogate="key"
    )


def restate(people: VersionedTable, rows: list[tuple]) -> versioned.Version:
    source_df = table(people.spark, "id int, name string", rows)
    return merge(
        people, source_df, ["id"], people.version().load + 1, replacing=people.read()
    )


def keys(people: VersionedTable) -> dict[int, int]:
    return dict(people.read().select("id", "key").collect())


def test_superseded_directories_are_listed_but_not_deleted(people):
    first_version = restate(people, [(1, "a")])
    people.overwrite(people.read(), load=2)
    assert people.superseded() == []
    assert people.superseded(kept_versions=1) == [
        f"{people.path}/{first_version.base[0]}"
    ]
    assert people.read(first_version).count() == 1


def test_merge_writes_only_changed_rows_and_preserves_keys(people):
    restate(people, [(1, "a"), (2, "b"), (3, None)])
    snapshot_df = people.read()
    initial_keys = keys(people)

    version = restate(people, [(1, None), (3, None), (4, "d")])
    assert (version.inserted, version.updated, version.deleted) == (1, 1, 1)
    assert_rows_equal(people.read().drop("key"), [(1, None), (3, None), (4, "d")])
    assert [keys(people)[person_id] for person_id in (1, 3)] == [
        initial_keys[1],
        initial_keys[3],
    ]
    assert_rows_equal(people.deleted_since(1), [(initial_keys[2], 2, "b")])
    assert_rows_equal(snapshot_df.drop("key"), [(1, "a"), (2, "b"), (3, None)])

    replayed_version = restate(people, [(1, None), (3, None), (4, "d")])
    assert (replayed_version.base, replayed_version.changes) == (
        version.base,
        version.changes,
    )


def test_partial_restatement_writes_only_changed_rows_including_null_keys(
    spark, tmp_path
):
    counts_table = VersionedTable(
        spark, str(tmp_path), {"id": "int", "n": "int"}, ["id"], null_is_key=True
    )
    first_version = counts_table.overwrite(
        table(spark, "id int, n int", [(None, 1), (1, 1), (2, 1), (9, 1)]), load=1
    )
    steps = [
        ([(None, 2), (1, 1), (3, 1)], (2, 1)),
        ([(None, 2), (1, 1), (3, 1)], (0, 0)),
        ([(1, 1), (2, 5)], (1, 2)),
    ]
    for load_id, (rows, expected_counts) in enumerate(steps, start=2):
        subset_df = counts_table.read().where("id IS NULL OR id < 9")
        version = counts_table.restate(
            subset_df, table(spark, "id int, n int", rows).select("n", "id"), load_id
        )
        assert ((version.updated, version.deleted), version.base) == (
            expected_counts,
            first_version.base,
        )
        assert_rows_equal(counts_table.read(), [*rows, (9, 1)])


def test_deleted_surrogate_key_is_not_reused_after_compaction(people):
    restate(people, [(1, "a")])
    first_key = keys(people)[1]
    restate(people, [])
    people.compact()
    restate(people, [(1, "a")])
    assert keys(people)[1] > first_key


def test_many_small_loads_are_compacted_into_plain_parquet(spark, people, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 2)
    for name in "abcd":
        restate(people, [(1, name), (2, "same")])
        assert_rows_equal(people.read().drop("key"), [(1, name), (2, "same")])
    assert not people.version().changes
    assert_rows_equal(spark.read.parquet(people.compact()), people.read().collect())


def test_small_changes_to_large_table_are_compacted_without_rewriting_base(
    people, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 1)
    unchanged_rows = [(person_id, "same") for person_id in range(10, 60)]
    base = restate(people, [(1, "a"), (2, "leaves"), *unchanged_rows]).base
    for name in "bcd":
        restate(people, [(1, name), *unchanged_rows])
        assert_rows_equal(people.read().drop("key"), [(1, name), *unchanged_rows])
    assert (
        people.version().base,
        len(people.version().changes),
        people.version().change_rows,
    ) == (base, 1, 2)


def test_failed_write_leaves_table_unchanged(spark, people):
    restate(people, [(1, "a")])
    failing_df = spark.range(100, numPartitions=4).select(
        col("id").alias("key"),
        col("id").cast("int"),
        expr("if(id = 99, raise_error('lost'), 'x') AS name"),
    )
    with pytest.raises(PySparkException, match="lost"):
        people.insert(failing_df, load=2)
    assert not people.has_load(2)
    assert_rows_equal(people.read().drop("key"), [(1, "a")])


def test_commit_log_rejects_conflicting_commit(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path / "ledger"))
    commit_log.append({"by": "first"}, 1)
    with pytest.raises(FileExistsError):
        commit_log.append({"by": "second"}, 1)
    assert (commit_log.last_number(), commit_log.last()) == (1, {"by": "first"})


def test_commit_log_appends_after_highest_commit_number(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path / "ledger [1]"))
    for commit_number in (9, 11, 10):
        commit_log.append({}, commit_number)
    commit_log.append({"next": True})
    assert (commit_log.last_number(), commit_log.last()) == (12, {"next": True})


def test_scratch_space_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with ScratchSpace(spark) as other_scratch:
        other_scratch.keep(spark.range(1))
        with ScratchSpace(spark) as scratch:
            assert scratch.keep(spark.range(3)).count() == 3
        assert Path(scratch.path).parent == checkpoint_dir
        assert not Path(scratch.path).exists()
        assert Path(other_scratch.path).exists()


def test_key_map_assigns_consecutive_keys_and_is_idempotent(spark, tmp_path):
    key_map = SurrogateKeyMap(spark, str(tmp_path / "keys"), "id", "key")
    batches = {1: [30, 10, 10, None], 2: [20, 30, -5], 3: [30, 10]}
    for run_number in (1, 1, 2, 3):
        key_map.extend(table(spark, "id bigint", zip(batches[run_number])), run_number)
    assert_rows_equal(key_map.read(), [(10, 1, 1), (30, 2, 1), (-5, 3, 2), (20, 4, 2)])
