"""Streaming results must match a single run despite out-of-order batches, a crash and restarts."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_dataframe,
    row,
    collect_rows,
    settings,
)
from tillbook.sources.csv_files import write_sales_csv
from tillbook.star.derive import TABLE_BUILDERS
from tillbook.streaming import sql
from tillbook.streaming.alerts import LargeLineAlerts, SecondPurchases
from tillbook.streaming.totals import (
    CustomerTotalsStream,
    DailyRegionSalesStream,
    TopCustomersStream,
)


def test_refund_promotes_next_customer_to_leaderboard(spark, warehouse):
    job = TopCustomersStream(warehouse, places=1)
    job.process(
        make_dataframe(spark, [row(sales=50), row(customer_id="C2", sales=30)]), "first"
    )
    assert collect_rows(job.output.read()) == [(date(2016, 3, 1), "C1", 50, 1)]
    job.process(make_dataframe(spark, [row(sales=-40)]), "second")
    assert collect_rows(job.output.read()) == [(date(2016, 3, 1), "C2", 30, 1)]
