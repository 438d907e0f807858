"""SQL point lookups on sales must avoid a full fact table scan, even after incremental loads."""

from datetime import date

import pytest
from playledger.operators import lookups
from playledger.operators.lookups import Lookup, lookup_sales
from playledger.sources.layout import write_sales_layout
from tests.test_store import ids

SALES_ROW_COUNT = 400_000


def line(line_id, sale_date, units=1):
    return (line_id, 0, 2, 2, 3, sale_date, units, "5")


def count_result_and_scanned_rows(df):
    """Return the result row count and the number of rows decoded by the scan."""
    result_count = len(df.collect())
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return result_count, scan.metrics().apply("numOutputRows").value()


def test_lookups_work_without_sales_layout_for_any_id_count(spark, store, monkeypatch):
    store.publish_as("unsorted")
    assert ids(lookup_sales(spark, "unsorted", Lookup(platform="vapor"))) == []
    for id_list_limit in (1000, 1):
        monkeypatch.setattr(lookups, "LISTED_IDS", id_list_limit)
        sales_filter = Lookup(start=date(2023, 2, 10), title="Alpha")
        assert ids(lookup_sales(spark, "unsorted", sales_filter)) == [2, 4, 5]
