"""Late sales: every distinct row counts for its day or is set aside, whatever the batches and stops."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from starmart import schemas
from starmart.streaming import arrivals
from starmart.streaming.feed import StreamTable

FIRST = date(2024, 3, 1)


def sale(arrived, made, store="s1", quantity=1, price="2.50"):
    """A sale by the day numbers of its arrival and of the sale."""
    return FIRST + timedelta(arrived), made if made is None else FIRST + timedelta(made), store, quantity, price


def deliver(spark, folder, rows):
    text = spark.createDataFrame(rows, "arrival_date date, sale_date date, store_email string, sale_quantity int, p string")
    text.selectExpr("arrival_date", "sale_date", "store_email", "sale_quantity", "cast(p AS decimal(10,2)) AS sale_total_price").write.mode("append").parquet(folder)


def run(spark, scratch_dir):
    source = StreamTable(spark, f"{scratch_dir}/incoming", "*.parquet", schemas.SALE_ARRIVALS)
    query = arrivals.start_arrivals(source, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    query.awaitTermination()
    arrivals.check_order(query)


def test_days_and_late_sales_hold_every_distinct_row(spark, scratch_dir):
    deliveries = [
        [sale(0, 0), sale(0, 0), sale(0, -7), sale(0, -8), sale(0, None), sale(0, 0, None, None, None)],
        [sale(1, 0), sale(1, 1), sale(0, 0)],  # the last one is delivered again, a day later
        [sale(8, 1), sale(8, 0), sale(8, 0, "s2"), sale(8, None)],
    ]
    for rows in deliveries:  # each run starts anew from the checkpoint
        deliver(spark, f"{scratch_dir}/incoming", rows)
        run(spark, scratch_dir)
    got = {(r.sale_date and (r.sale_date - FIRST).days, r.store_email): tuple(r)[2:] for r in arrivals.daily_sales(spark, f"{scratch_dir}/out").collect()}
    assert got == {
        (-8, "s1"): (None, 0, 2.5, 1, True),
        (-7, "s1"): (2.5, 1, None, 0, True),
        (0, "s1"): (5.0, 2, 2.5, 1, True),
        (0, "s2"): (None, 0, 2.5, 1, True),
        (0, None): (None, 1, None, 0, True),
        (1, "s1"): (5.0, 2, None, 0, False),
        (None, "s1"): (None, 0, 5.0, 2, False),
    }
    distinct = {row for rows in deliveries for row in rows}
    assert sum(r[1] + r[3] for r in got.values()) == len(distinct)
    aside = arrivals.set_aside(spark, f"{scratch_dir}/out").groupBy("standing").count().collect()
    assert dict(map(tuple, aside)) == {"late": 3, "undated": 2}


def test_delivery_out_of_order_is_an_error(spark, scratch_dir):
    for rows in ([sale(20, 20)], [sale(21, 21)], [sale(2, 2)]):
        deliver(spark, f"{scratch_dir}/incoming", rows)
        if rows[0] == sale(2, 2):
            with pytest.raises(ValueError, match="out of order"):
                run(spark, scratch_dir)
        else:
            run(spark, scratch_dir)
