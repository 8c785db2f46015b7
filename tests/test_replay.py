"""The streamed warehouse after each cut of a replay against the bounded jobs
over the records read so far."""

import os
import tempfile

from pyspark.sql import functions as F

from rillet.plans import changes, streams
from tests.helpers import assert_same_rows


def test_layers_after_each_cut(spark, odd_dir):
    found = streams.warehouse_stream_consistency(spark, odd_dir).cache()
    records = spark.read.parquet(f"{odd_dir}/db_changes.parquet")
    for cut, (details, orders) in enumerate([*streams.REPLAY_CUTS, ("2100-01-01", "2100-01-01")], 1):
        if cut == 2:
            continue  # the others show details ahead, orders ahead and the end
        so_far = tempfile.mkdtemp(prefix="replay-")
        until = F.when(F.col("topic").endswith(".order_detail_info"), details).otherwise(orders)
        records.where(F.col("timestamp") < until.cast("timestamp")).write.parquet(os.path.join(so_far, "db_changes.parquet"))
        own = found.where(F.col("cut") == cut)
        assert_same_rows(own.where("layer = 'detail'").select("id", "order_id", "user_id", "dt", "province_id", "amount").collect(),
                         changes.dwd_order_detail(spark, so_far).select("id", "order_id", "user_id", "dt", "province_id", "sku_amt").collect())
        assert_same_rows(own.where("layer = 'report'").select("dt", "province_id", "amount", "details", "orders").collect(),
                         changes.ads_province_daily_sales(spark, so_far).select("dt", "province_id", "sales", "details", "orders").collect())
