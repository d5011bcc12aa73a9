"""Streams over submissions split into files by seq: equal to the batch result,
across a stop and restart, and unchanged by a replayed micro-batch."""

import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from bloomstar.operators.intake import list_orders
from bloomstar.plans import expected_sql, intake
from bloomstar.sources.exports import export_path, read_export
from bloomstar.streaming import intake_stream as ist
from bloomstar.streaming import monitors
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_over

N_FILES = 4


def split_submissions(exports: str, folder: str, n_files: int = N_FILES) -> list[str]:
    """Write the submissions as n files of consecutive seq ranges, oldest first."""
    table = pq.read_table(export_path(exports, "order_submissions"))
    seqs = sorted(table.column("seq").to_pylist())
    cuts = [seqs[len(seqs) * i // n_files] for i in range(1, n_files)] + [seqs[-1] + 1]
    os.makedirs(folder, exist_ok=True)
    paths, lower = [], None
    for i, upper in enumerate(cuts):
        mask = pc.less(table.column("seq"), upper)
        if lower is not None:
            mask = pc.and_(mask, pc.greater_equal(table.column("seq"), lower))
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.filter(mask), path)
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
        paths.append(path)
        lower = upper
    return paths


@pytest.fixture(scope="module")
def exports():
    folder = data_dir("sf0.001")
    return folder, duck_over(folder)


def web_orders_copy(exports_dir, scratch) -> str:
    """A writable web-order table holding the stored web orders."""
    table = os.path.join(scratch, "web_orders")
    os.makedirs(table)
    shutil.copyfile(export_path(exports_dir, "intake_log"), os.path.join(table, "stored.parquet"))
    return table


def run_intake(spark, exports_dir, subs_folder, table, scratch):
    """Run the stream until everything has arrived; returns all that it appended so far."""
    checkpoint = os.path.join(scratch, "checkpoint")
    ist.start_intake_stream(spark, exports_dir, table, os.path.join(scratch, "rejects"), checkpoint,
                            submissions_folder=subs_folder, file_glob="*.parquet",
                            max_files_per_trigger=1, available_now=True).awaitTermination()
    return ist.stream_appended_orders(spark, table, checkpoint)


def test_stream_equals_batch_across_restart_and_replay(spark, exports, scratch_dir):
    folder, con = exports
    files = split_submissions(folder, os.path.join(scratch_dir, "all"))
    arriving = os.path.join(scratch_dir, "arriving")
    os.makedirs(arriving)
    table = web_orders_copy(folder, scratch_dir)
    # First run sees half of the files, then stops.
    for f in files[:2]:
        os.link(f, os.path.join(arriving, os.path.basename(f)))
    assert run_intake(spark, folder, arriving, table, scratch_dir).count() > 0
    # The rest arrives; the restarted stream continues from its checkpoint.
    for f in files[2:]:
        os.link(f, os.path.join(arriving, os.path.basename(f)))
    appended = run_intake(spark, folder, arriving, table, scratch_dir)
    expected = con.execute(expected_sql.INTAKE_BATCH_LOAD).fetchall()
    assert_same_rows(appended.collect(), expected, "stream")
    rejects = os.path.join(scratch_dir, "rejects")
    assert intake.read_rejects(spark, rejects).count() + len(expected) == spark.read.parquet(*files).count()

    # Replaying the last micro-batch, finished or not, changes nothing.
    name = ist.stream_name(spark, os.path.join(scratch_dir, "checkpoint"))
    last = spark.read.schema(ist.ORDER_SUBMISSIONS).parquet(files[3])
    ist.intake_batch_writer(folder, table, rejects, name)(last, 3)
    assert_same_rows(appended.collect(), expected, "finished batch")
    os.remove(os.path.join(table, "_loads", f"{name}-3", "done"))
    ist.intake_batch_writer(folder, table, rejects, name)(last, 3)
    again = ist.stream_appended_orders(spark, table, os.path.join(scratch_dir, "checkpoint"))
    assert_same_rows(again.collect(), expected, "unfinished batch")


def test_stream_and_batch_loads_share_one_id_sequence(spark, exports, scratch_dir):
    folder, con = exports
    files = split_submissions(folder, os.path.join(scratch_dir, "all"), 3)
    arriving = os.path.join(scratch_dir, "arriving")
    os.makedirs(arriving)
    table = web_orders_copy(folder, scratch_dir)
    os.link(files[0], os.path.join(arriving, "a.parquet"))
    run_intake(spark, folder, arriving, table, scratch_dir)
    intake.intake_batch_load(spark, spark.read.parquet(files[1]), read_export(spark, folder, "customer_master"),
                             read_export(spark, folder, "product_master"), table,
                             os.path.join(scratch_dir, "rejects"), scratch_dir)
    os.link(files[2], os.path.join(arriving, "c.parquet"))
    run_intake(spark, folder, arriving, table, scratch_dir)
    # Files hold consecutive seq ranges, so the table equals that of a single load.
    assert_same_rows(list_orders(intake.read_web_orders(spark, table)).collect(),
                     con.execute(expected_sql.APPEND_INTAKE).fetchall(), "stream, batch, stream")


def test_retry_appends_what_now_passes(spark, exports, scratch_dir):
    folder, con = exports
    table, rejects = web_orders_copy(folder, scratch_dir), os.path.join(scratch_dir, "rejects")
    subs, customers, products = (read_export(spark, folder, n) for n in
                                 ("order_submissions", "customer_master", "product_master"))
    intake.intake_batch_load(spark, subs, customers.where("created_at < '2025-01-01'"), products, table, rejects,
                             scratch_dir)
    before = intake.read_web_orders(spark, table).collect()
    added = intake.retry_rejected_orders(spark, customers, products, table, rejects, scratch_dir).collect()
    assert len(added) > 0
    top = max(r.id for r in before)
    assert sorted(r.id for r in added) == list(range(top + 1, top + 1 + len(added)))
    assert_same_rows(intake.read_web_orders(spark, table).collect(), before + added, "all kept")
    without_id = [r[1:] for r in con.execute(expected_sql.APPEND_INTAKE).fetchall()]
    assert_same_rows([r[1:] for r in before + added], without_id, "one load with all customers")
    assert_same_rows(intake.read_rejects(spark, rejects).collect(),
                     con.execute(expected_sql.INTAKE_REJECTS).fetchall(), "rejects")
    assert intake.retry_rejected_orders(spark, customers, products, table, rejects, scratch_dir).count() == 0
    assert intake.read_web_orders(spark, table).count() == len(before) + len(added)


def _monitor(spark, start, read, exports_dir, subs_folder, work):
    stream = ist.submissions_stream(spark, subs_folder, "*.parquet", max_files_per_trigger=1)
    q = start(spark, stream, exports_dir, f"{work}/out", f"{work}/ckpt", available_now=True)
    q.awaitTermination()
    return read(spark, f"{work}/out")


@pytest.mark.parametrize("name,start,read", [
    ("stream_rejection_counts", monitors.start_rejection_counts, monitors.read_rejection_counts),
    ("stream_hourly_intake", monitors.start_hourly_intake, monitors.read_hourly_intake),
    ("stream_running_kpis", monitors.start_running_kpis, monitors.read_running_kpis),
])
def test_monitors_equal_batch_over_several_micro_batches(spark, exports, scratch_dir, name, start, read):
    folder, con = exports
    subs = os.path.join(scratch_dir, "subs")
    split_submissions(folder, subs)
    got = _monitor(spark, start, read, folder, subs, os.path.join(scratch_dir, name)).collect()
    assert_same_rows(got, con.execute(getattr(expected_sql, name.upper())).fetchall(), name)


def test_running_kpis_resume_after_stop(spark, exports, scratch_dir):
    folder, con = exports
    staging = os.path.join(scratch_dir, "all")
    files = split_submissions(folder, staging)
    arriving = os.path.join(scratch_dir, "arriving")
    os.makedirs(arriving)
    work = os.path.join(scratch_dir, "kpis")
    for f in files[:1]:
        os.link(f, os.path.join(arriving, os.path.basename(f)))
    _monitor(spark, monitors.start_running_kpis, monitors.read_running_kpis, folder, arriving, work)
    for f in files[1:]:
        os.link(f, os.path.join(arriving, os.path.basename(f)))
    got = _monitor(spark, monitors.start_running_kpis, monitors.read_running_kpis, folder, arriving, work)
    assert_same_rows(got.collect(), con.execute(expected_sql.STREAM_RUNNING_KPIS).fetchall(), "resume")


def test_each_micro_batch_reads_current_dimensions(spark, scratch_dir):
    """A customer added to the export between two micro-batches is known to the second."""
    folder = data_dir("sf0.001")
    exports = os.path.join(scratch_dir, "exports")
    os.makedirs(exports)
    for name in ("customer_master", "product_master", "intake_log"):
        shutil.copyfile(export_path(folder, name), export_path(exports, name))
    # Two made-up forms from a customer id that is not in the export yet.
    subs = pq.read_table(export_path(folder, "order_submissions")).slice(0, 2).to_pylist()
    sku = [r for r in pq.read_table(export_path(folder, "product_master")).to_pylist()
           if r["sku"] and r["cost"] is not None and r["cost"] >= 0][0]["sku"]
    forms = []
    for i, base in enumerate(subs):
        forms.append({**base, "seq": i + 1, "order_id": f"WNEW{i}", "customer_id": "CNEW0000001", "sku": sku,
                      "quantity": "1", "unit_price": "10.00", "order_date": "2025-03-01", "channel": "web"})
    schema = pq.read_table(export_path(folder, "order_submissions")).schema
    arriving = os.path.join(scratch_dir, "arriving")
    os.makedirs(arriving)
    table = web_orders_copy(folder, scratch_dir)
    kpis = os.path.join(scratch_dir, "kpis")

    pq.write_table(pa.Table.from_pylist(forms[:1], schema), os.path.join(arriving, "part-000.parquet"))
    assert run_intake(spark, exports, arriving, table, scratch_dir).count() == 0
    stored = intake.read_rejects(spark, os.path.join(scratch_dir, "rejects")).collect()
    assert [r.error_code for r in stored] == ["unknown_customer"]
    running = _monitor(spark, monitors.start_running_kpis, monitors.read_running_kpis, exports, arriving, kpis)
    assert [tuple(r) for r in running.collect()] == [(0, 0, 0, 0)]

    customers = pq.read_table(export_path(exports, "customer_master"))
    new_row = {**customers.slice(0, 1).to_pylist()[0], "customer_id": "CNEW0000001"}
    pq.write_table(pa.concat_tables([customers, pa.Table.from_pylist([new_row], customers.schema)]),
                   export_path(exports, "customer_master"))
    pq.write_table(pa.Table.from_pylist(forms[1:], schema), os.path.join(arriving, "part-001.parquet"))
    assert [r.order_id for r in run_intake(spark, exports, arriving, table, scratch_dir).collect()] == ["WNEW1"]
    running = _monitor(spark, monitors.start_running_kpis, monitors.read_running_kpis, exports, arriving, kpis)
    assert [tuple(r) for r in running.collect()] == [(1, 1, 1, 10)]
