"""Entry points that stream a data directory's ``sales_feed`` into an empty temporary warehouse.

Each processes all available input and returns the job's output table. To run a job continuously or
resume it later, instantiate it with your own ``Warehouse``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import cast_output_numerics
from tillbook.sources.inputs import input_path, read_input
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.alerts import LargeLineAlerts, SecondPurchases
from tillbook.streaming.totals import (
    CustomerTotalsStream,
    DailyRegionSalesStream,
    TopCustomersStream,
)
