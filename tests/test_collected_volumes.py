"""Tables that scale with the size of the bank must not be collected for a broadcast, even if their files are small."""

from uuid import uuid4

from cardvigil.loads.blacklist import load_blacklist
from cardvigil.rules.screening import RuleInputs, RuleEvaluator
from cardvigil.runtime.scratch import materialize
from tests.made_up import day
from tests.support import assert_same_rows, collect_row_counts

ROWS = 50_000
MAX_RESULT_BYTES = 4 * ROWS


def measure_max_result_bytes(spark, job):
    """Run a job and return its largest stage result size in bytes, excluding per-task overhead."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stage_ids = {
        stage_id
        for info in job_infos
        for stage_id in info.stageIds
        if tracker.getStageInfo(stage_id)
    }
    attempts = map(jvm_sc.statusStore().lastStageAttempt, stage_ids)
    return max(
        attempt.resultSize() - 20_000 * attempt.numCompleteTasks()
        for attempt in attempts
    )


def test_report_does_not_collect_owners(spark):
    # Synthetic card owners with two transactions each. One contract has expired.
    owners = spark.range(0, ROWS, numPartitions=2).selectExpr(
        *(f"md5(string(id)) AS {name}" for name in ("card_key", "passport", "phone")),
        "string(id) AS fio",
        "IF(id = 7, DATE '2024-01-01', NULL) AS valid_to",
    )
    facts = spark.range(0, 2 * ROWS, numPartitions=2).selectExpr(
        f"md5(string(id % {ROWS})) AS card_key",
        "TIMESTAMP_NTZ '2024-02-01' AS trans_date",
        "'T1' AS terminal",
    )
    cities = spark.sql("SELECT 'T1' AS terminal, 'Омск' AS terminal_city")
    evaluator = RuleEvaluator.since(
        RuleInputs(materialize(facts), materialize(owners), cities)
    )

    def run_report():
        alerts = evaluator.report(day(2), ["expired_contract", "different_cities"])
        assert_same_rows(collect_row_counts(alerts, "fio"), [("7",)] * 2)

    assert measure_max_result_bytes(spark, run_report) < MAX_RESULT_BYTES


def test_blacklist_load_does_not_collect_incoming_or_existing_entries(spark, warehouse):
    # Synthetic passports. The second load adds one new entry.
    entries = spark.range(0, ROWS, numPartitions=2).selectExpr(
        "id", "left(md5(string(id)), 11) AS passport", "DATE '2024-01-01' AS entry_date"
    )

    def run_loads():
        load_blacklist(
            warehouse,
            entries.filter("id > 0").selectExpr("*", "DATE '2024-02-01' AS file_date"),
            "first",
        )
        load_blacklist(
            warehouse,
            entries.selectExpr("*", "DATE '2024-02-02' AS file_date"),
            "second",
        )

    assert measure_max_result_bytes(spark, run_loads) < MAX_RESULT_BYTES
    assert collect_row_counts(warehouse.blacklist.read(), "batch_date") == {
        (day(1),): ROWS - 1,
        (day(2),): 1,
    }
