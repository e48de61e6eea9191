import pytest

from tabloom.plans.tracking.runs import registry_promote
from tabloom.sources.loads import LoadedTable
from tests.support import assert_same_rows, column, append_table_rows, collect_rows


def test_promotion_recovers_from_interruption_and_is_idempotent(
    spark, data_dir, out, monkeypatch
):
    original_write = LoadedTable.write

    def interrupt_registry_write(table, df, load):
        if table.path.endswith("/registry"):
            raise InterruptedError
        original_write(table, df, load)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(LoadedTable, "write", interrupt_registry_write)
        registry_promote(spark, data_dir, out)
    first_result = collect_rows(registry_promote(spark, data_dir, out))
    assert_same_rows(
        registry_promote(spark, data_dir, out),
        [row | {"old_stage": row["new_stage"]} for row in first_result],
    )
    promoted = [
        {"run_id": row["run_id"]}
        for row in first_result
        if row["new_stage"] == "Production" != row["old_stage"]
    ]
    assert_same_rows(
        spark.read.parquet(f"{out}/registry_promotions").select("run_id"), promoted
    )


def test_run_finishing_between_promotions_can_be_promoted(spark, tmp_path, out):
    def promote_and_get_stages(status):
        base_run = {"round_id": 1, "experiment": "e", "version": 1, "stage": "None"}
        runs = [
            base_run
            | {
                "run_id": 1,
                "model_name": "quick",
                "status": "FINISHED",
                "metrics": {"rmse": 2.0},
            },
            base_run
            | {
                "run_id": 2,
                "model_name": "slow",
                "status": status,
                "metrics": {"rmse": 1.0},
            },
        ]
        return column(
            registry_promote(
                spark, append_table_rows(tmp_path / status, "model_runs", runs), out
            ),
            "new_stage",
            "run_id",
        )

    assert [promote_and_get_stages("RUNNING"), promote_and_get_stages("FINISHED")] == [
        ["Production", "Archived"],
        ["Archived", "Production"],
    ]
