"""Shape of the physical plans: no Python evaluation in the relational jobs,
filters and column pruning reach the Parquet scan, and no full table is
funnelled into a single partition."""

from __future__ import annotations

import pytest

from tessera.plans import applications, message_filter, messages, people, ratings, retail, shareholdings, trips

RELATIONAL_JOBS = [
    applications.channel_counts, applications.top_channels, people.people, people.people_summary,
    people.people_by_age, people.male_occupations, people.zip_padded_slices, retail.typed_invoice_lines,
    retail.country_sales_summary, retail.stock_code_cogroup, retail.stock_code_descriptions,
    retail.lines_without_cancelled_codes, retail.stock_codes_in_both_months, retail.invoice_baskets,
    trips.trip_calendar_counts, trips.trip_busiest_hour_centre, trips.base_hour_grid, trips.trip_row_positions,
    messages.batch_word_count, messages.message_tokens, messages.message_hashed_term_counts,
    messages.message_tf_idf, messages.message_char_bigrams, messages.message_id_slices,
    message_filter.filter_roc_auc, message_filter.filter_best_threshold, ratings.item_mean_rmse,
    shareholdings.parse_shareholdings, shareholdings.shareholding_latest,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Jobs that rank a grouped table whose size is bounded by a parameter: the
# (hour, centre) table has at most 24 rows per given centre.
BOUNDED_GROUPS = {"trip_busiest_hour_centre": "HashAggregate(keys=[_groupingexpression"}


@pytest.mark.parametrize("job", RELATIONAL_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation_and_no_full_table_in_one_partition(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = " ".join(lines[i + 1:i + 3])
            # Allowed only on top of a global partial aggregate, the
            # per-partition offset table (one row per partition) or a
            # parameter-bounded grouped table.
            allowed = ["HashAggregate(keys=[]", "_bucket", "partial_"]
            if job.__name__ in BOUNDED_GROUPS:
                allowed.append(BOUNDED_GROUPS[job.__name__])
            assert any(a in below for a in allowed), line


def test_lookup_filter_is_pushed_into_the_scan(spark, sf0001):
    plan = _plan(retail.lookup_invoice_first_line(spark, sf0001, invoice_no="10000000"))
    assert "PushedFilters: [IsNotNull(invoice_no), EqualTo(invoice_no,10000000)]" in plan
    assert "TakeOrderedAndProject(limit=1" in plan


def test_only_needed_columns_are_read(spark, sf0001):
    assert "ReadSchema: struct<dt:timestamp,lat:double,lon:double>" in _plan(trips.trip_hour_counts(spark, sf0001))
    assert "ReadSchema: struct<invoice_no:string,stock_code:string>" in _plan(
        retail.lines_without_cancelled_codes(spark, sf0001))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(item_id), IsNotNull(rating)" in _plan(
        ratings.valid_ratings(spark, sf0001))
