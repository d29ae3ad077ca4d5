"""What happened to merchants over time: money settled by export day, and the names they went by."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qrmart import schemas as S
from qrmart.functions.cells import is_valid_key, nan_to_null
from qrmart.functions.labels import terminal_mid
from qrmart.plans.current import is_paid
from qrmart.plans.lines import export_date


def merchant_settlement(bronze: DataFrame) -> DataFrame:
    """For each export day and merchant the change in the money collected, and the new balance; days without a change are left out.

    A transaction counts in its latest version up to that day: one that turns
    into a refund or moves to another merchant is taken back from where it was.
    Lines without an export date or id are ignored.  Merchant NULL holds the
    money of lines whose label names none.
    """
    order = [S.SOURCE_FILE, "stt", *[c for c in S.LINE_COLUMNS if c not in (S.SOURCE_FILE, "stt", "ma_gd")]]
    dated = bronze.filter("ma_gd <> ''").withColumn("export_date", export_date(F.col(S.SOURCE_FILE))).filter("export_date is not null")
    versions = dated.groupBy("ma_gd", "export_date").agg(F.max(F.struct(*order)).alias("line")).select(
        "ma_gd", "export_date", terminal_mid(nan_to_null("line.ma_ten_terminal")).alias("mid"),
        F.when(is_paid("line.trang_thai"), F.col("line.so_tien_sau_km")).alias("amount"),
    )
    # A transaction has few versions, so these windows stay small.
    by_day = Window.partitionBy("ma_gd").orderBy("export_date")
    known = versions.withColumns({"old_mid": F.lag("mid").over(by_day), "old_amount": F.lag("amount").over(by_day)})
    both = versions.select("export_date", "mid", "amount").union(known.select("export_date", "old_mid", (-F.col("old_amount")).cast(S.AMOUNT_TYPE)))
    days = both.filter("amount <> 0").groupBy("export_date", "mid").agg(F.sum("amount").cast("decimal(38,2)").alias("net_amount"))
    so_far = Window.partitionBy("mid").orderBy("export_date")
    return days.filter("net_amount <> 0").withColumn("balance", F.sum("net_amount").over(so_far).cast("decimal(38,2)"))


def merchant_history(bronze: DataFrame) -> DataFrame:
    """The display names of each merchant with the time each was in use; a name that returns starts a new period.

    Names are the same when they differ only in case or in outer spaces; the
    lowest spelling is shown.  Lines are ordered by payment time, then name.
    Periods are found day by day and then stitched together, so the lines of a
    busy merchant are spread over as many tasks as it has days.
    """
    time, mid = F.col("thoi_gian_thanh_toan"), terminal_mid(nan_to_null("ma_ten_terminal"))
    spelling = F.trim("ten_merchant")
    named = bronze.select(mid.alias("mid"), time.alias("at"), spelling.alias("ten_merchant"), F.lower(spelling).alias("name")).filter(
        is_valid_key("mid", ["", "nan"]) & is_valid_key("ten_merchant", ["", "nan"]) & F.col("at").isNotNull() & (F.year("at") != 2006))
    moments = named.groupBy("mid", "at", "name").agg(F.min("ten_merchant").alias("ten_merchant"), F.count(F.lit(1)).alias("line_count"))

    day = F.to_date("at").alias("day")
    in_day = Window.partitionBy("mid", "day").orderBy("at", "name")
    turns = moments.select("*", day).withColumn("turn", F.coalesce(F.lag("name").over(in_day) != F.col("name"), F.lit(False)).cast("int"))
    runs = turns.withColumn("run", F.sum("turn").over(in_day)).groupBy("mid", "day", "run", "name").agg(
        F.min("at").alias("at"), F.min("ten_merchant").alias("ten_merchant"), F.sum("line_count").alias("line_count"))

    # From here on a merchant has a row for each day and name.
    in_time = Window.partitionBy("mid").orderBy("day", "run")
    fresh = F.coalesce(F.lag("name").over(in_time) != F.col("name"), F.lit(True)).cast("bigint")
    periods = runs.withColumn("fresh", fresh).withColumn("version", F.sum("fresh").over(in_time)).groupBy("mid", "version").agg(
        F.min("ten_merchant").alias("ten_merchant"), F.min("at").alias("valid_from"), F.sum("line_count").cast("bigint").alias("line_count"))
    return periods.select("mid", "version", "ten_merchant", "valid_from",
                          F.lead("valid_from").over(Window.partitionBy("mid").orderBy("version")).alias("valid_to"), "line_count")
