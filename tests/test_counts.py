"""Per-batch counts: laws between them and the approximate distinct count."""

from tests.conftest import data_dir
from tidemark.plans import table_runs


def test_batch_count_laws(spark):
    for r in table_runs.batch_counts(spark, data_dir("sf0.01")).collect():
        assert r.bronze_records == r.valid_records + r.invalid_records
        assert r.new_records <= r.dedup_records <= r.valid_records


def test_approximate_distinct_ids_within_the_allowed_error(spark):
    folder = data_dir("sf0.01")
    exact = {r.source_file: r for r in table_runs.batch_counts(spark, folder).collect()}
    approx = table_runs.approx_batch_counts(spark, folder).collect()
    assert len(approx) == len(exact)
    close = 0
    for a in approx:
        e = exact[a.source_file]
        assert (a.bronze_records, a.valid_records, a.invalid_records) == (e.bronze_records, e.valid_records, e.invalid_records)
        err = abs(a.dedup_estimate - e.dedup_records)
        assert err <= 0.10 * e.dedup_records + 1
        close += err <= 0.05 * e.dedup_records + 1
    assert close >= 0.99 * len(approx)
