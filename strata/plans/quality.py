"""Data-quality profiles and audits of the raw extracts.

They make dirty data visible before the cleaning step decides defaults:
repeats, late rows, unknown codes, hot tenants, NULLs, orphans, amounts
that disagree with price times count, and declared relations tested on the
real rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import ensure_checkpoint_dir, warehouse_for
from strata.functions.cleaning import ORDER_STATUS_CODES, SHIPMENT_STATUS_CODES, is_live, norm_code, tenant_text
from strata.operators.latest import latest_per_key
from strata.operators.sequence import consecutive_pairs
from strata.operators.skew import salted_group_aggregate, skew_safe_left_join
from strata.sources.schemas import EXTRACT_TABLES
from strata.sources.tables import read_table
from strata.storage import tables

STATUS_CODES = {
    "po_order": ORDER_STATUS_CODES,
    "po_order_item": ORDER_STATUS_CODES,
    "ship_header": SHIPMENT_STATUS_CODES,
    "ship_item": SHIPMENT_STATUS_CODES,
}

# Declared relations between the source tables: left table, key, right table, key, cardinality.
DECLARED_RELATIONS = (
    ("po_order", "id", "po_order_info", "order_id", "1:1"),
    ("po_order", "id", "po_order_item", "order_id", "1:n"),
    ("po_order_item", "id", "po_item_detail", "order_item_id", "1:1"),
    ("po_order_item", "id", "ship_item", "order_item_id", "1:n"),
    ("ship_header", "id", "ship_item", "shipments_id", "1:n"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_report(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows and repeats per extract date (rows equal in every column, NULLs equal)."""
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return distinct.groupBy("pt").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(
        F.lit(name).alias("table_name"), "pt", "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
    )


def late_report(name: str, df: DataFrame) -> DataFrame:
    """Rows extracted more than one day after their change, per extract date."""
    change_day = F.to_date("modify_time")
    lag = F.datediff(F.col("pt"), change_day)
    return df.groupBy("pt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > 1).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.min(change_day).alias("earliest_change_date"),
    ).select(F.lit(name).alias("table_name"), "pt", "rows", "late_rows", "max_lag_days", "earliest_change_date")


def status_profile(name: str, df: DataFrame) -> DataFrame:
    """Raw status values with their counts and whether they are known and cleanly formatted."""
    codes = STATUS_CODES[name]
    counts = df.groupBy(F.col("status").alias("raw_status")).agg(F.count(F.lit(1)).alias("rows"))
    normalized = norm_code("raw_status")
    known = F.coalesce(normalized.isin(list(codes)), F.lit(False))
    return counts.select(
        F.lit(name).alias("table_name"), "raw_status", "rows", normalized.alias("normalized"),
        known.alias("known"), (known & (F.col("raw_status") == normalized)).alias("clean"),
    ).withColumn("clean", F.coalesce("clean", F.lit(False)))


def tenant_skew(df: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Rows and share per tenant (NULL is one tenant); hot when the share reaches ``threshold``."""
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.groupBy("purchaser_id").agg(F.count(F.lit(1)).alias("rows"))
    share = (F.col("rows").cast("double") / total.cast("double"))
    return counts.select("purchaser_id", "rows", share.alias("share"), (share >= F.lit(threshold)).alias("hot"))


def null_profile(name: str, df: DataFrame) -> DataFrame:
    """NULL counts of every column in one scan of the table."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(c).isNull()).alias(c) for c in df.columns
    ]
    wide = df.agg(*aggs)
    long = wide.unpivot(["__rows"], df.columns, "column_name", "nulls")
    return long.select(
        F.lit(name).alias("table_name"), "column_name", F.col("__rows").alias("rows"), "nulls",
        F.try_divide(F.col("nulls").cast("double"), F.col("__rows").cast("double")).alias("null_fraction"),
    )


def amount_mismatches(items: DataFrame) -> DataFrame:
    """Order-line versions whose amount differs from count x price by more than one cent, exactly."""
    versions = items.dropDuplicates(["id", "modify_time"])
    expected = (F.col("count") * F.col("tax_included_price")).cast("decimal(38,8)")
    # the product is cast after the subtraction: a wider type would cost the last digit
    difference = (F.col("tax_included_amount") - F.col("count") * F.col("tax_included_price")).cast("decimal(38,8)")
    present = F.col("count").isNotNull() & F.col("tax_included_price").isNotNull() & F.col("tax_included_amount").isNotNull()
    return versions.where(present & (F.abs(difference) > F.lit(0.01))).select(
        "id", "modify_time", "count", F.col("tax_included_price").alias("price"),
        F.col("tax_included_amount").alias("amount"), expected.alias("expected"), difference.alias("difference"),
        "pt",
    )


def status_transitions(orders: DataFrame) -> DataFrame:
    """How orders move between status codes across their change history.

    Neighbouring versions are paired by range partitioning on
    (order, change time) rather than a per-order window, so an order with a
    huge history is spread over many tasks.
    """
    history = orders.select("id", "modify_time", norm_code("status").alias("status")).dropDuplicates(["id", "modify_time"])
    pairs = consecutive_pairs(history, "id", "modify_time", "status")
    return pairs.groupBy(F.col("from_value").alias("from_status"), F.col("to_value").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("id").alias("orders")
    )


def orphan_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose order header never arrived in any extract."""
    per_line = items.groupBy("id").agg(
        F.max(F.struct("modify_time", "purchaser_id", "order_id")).alias("last"),
        F.min("pt").alias("first_pt"),
        F.count(F.lit(1)).alias("rows"),
    )
    lines = per_line.select(
        F.col("id").alias("order_item_id"), F.col("last.order_id").alias("order_id"),
        tenant_text(F.col("last.purchaser_id")).alias("pur_id"), "first_pt", "rows",
    )
    headers = orders.select(F.col("id").alias("order_id")).distinct()
    return lines.join(headers, "order_id", "left_anti").select("order_item_id", "order_id", "pur_id", "first_pt", "rows")


def relation_audit(reduced: dict[str, DataFrame], relations=DECLARED_RELATIONS) -> DataFrame:
    """Declared relations tested on the rows: duplicates, orphans and join size per relation.

    Keys are counted per side and only the two count tables are joined, so
    the audit never runs the (possibly exploding) join itself.
    """
    frames = []
    for lt, lk, rt, rk, card in relations:
        lc = reduced[lt].groupBy(F.col(lk).alias("k")).agg(F.count(F.lit(1)).alias("ln"))
        rc = reduced[rt].groupBy(F.col(rk).alias("k")).agg(F.count(F.lit(1)).alias("rn"))
        key = F.col("k").isNotNull()  # null keys count as rows, and match nothing
        total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
        stats = lc.join(rc, "k", "full_outer").agg(
            total("ln").alias("left_rows"), total("rn").alias("right_rows"),
            total(F.when(~key, F.col("rn"))).alias("right_null_keys"),
            F.count_if(key & (F.col("ln") > 1)).alias("left_dup_keys"),
            F.count_if(key & (F.col("rn") > 1)).alias("right_dup_keys"),
            F.count_if(key & F.col("rn").isNull()).alias("left_orphan_keys"),
            F.count_if(key & F.col("ln").isNull()).alias("right_orphan_keys"),
            total(F.col("ln") * F.col("rn")).alias("join_rows"),
        )
        left_one, right_one = card.split(":")[0] == "1", card.split(":")[1] == "1"
        holds = (F.lit(not left_one) | (F.col("left_dup_keys") == 0)) & (F.lit(not right_one) | (F.col("right_dup_keys") == 0))
        frames.append(stats.select(F.lit(f"{lt}.{lk} = {rt}.{rk}").alias("relation"), F.lit(card).alias("declared"), "*", holds.alias("holds")))
    return _union(frames)


def tenant_line_aggregate(items: DataFrame, salts: int = 32) -> DataFrame:
    """Per-tenant aggregate of current live lines, salted on order id; equals the plain grouping."""
    current = latest_per_key(
        items.select("id", "order_id", "purchaser_id", "tax_included_amount", "is_deleted", "modify_time"),
        ["id"], ["modify_time"],
    ).where(is_live())
    out = salted_group_aggregate(
        current, ["purchaser_id"], "order_id",
        first=[
            F.count(F.lit(1)).alias("l"), F.count_distinct("order_id").alias("o"),
            F.sum("tax_included_amount").alias("a"), F.max("modify_time").alias("m"),
        ],
        second=[
            F.sum("l").alias("lines"), F.sum("o").alias("orders"),
            F.sum("a").cast("decimal(28,4)").alias("amount"), F.max("m").alias("last_change"),
        ],
        salts=salts,
    )
    return out.select("purchaser_id", "lines", "orders", "amount", "last_change")


def modifier_names(items: DataFrame, users: DataFrame, **kw) -> DataFrame:
    """Every extracted order line with its modifier's user name; balanced under hot and NULL keys."""
    fact = items.select("id", "modify_time", "modifier", "pt", "purchaser_id")
    dim = users.select("id", F.col("name").alias("modifier_name"))
    joined = skew_safe_left_join(
        fact, dim.withColumnRenamed("id", "user_id"), "modifier", "user_id",
        salt_cols=("id", "modify_time", "pt", "purchaser_id"), **kw,
    )
    return joined.select("id", "modify_time", "modifier", "modifier_name")


# ---- runnable jobs ---------------------------------------------------------------

def _all(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, source_dir, t) for t in EXTRACT_TABLES}


def run_duplicate_extract_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _union([duplicate_report(n, df) for n, df in _all(spark, source_dir).items()])


def run_late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _union([late_report(n, df) for n, df in _all(spark, source_dir).items()])


def run_status_code_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return _union([status_profile(n, read_table(spark, source_dir, n)) for n in STATUS_CODES])


def run_tenant_skew_profile(spark: SparkSession, source_dir: str, threshold: float = 0.05) -> DataFrame:
    return tenant_skew(read_table(spark, source_dir, "po_order_item"), threshold)


def run_column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return _union([null_profile(n, df) for n, df in _all(spark, source_dir).items()])


def store_amount_mismatches(items: DataFrame, path: str) -> DataFrame:
    """Replace the validation rows of every extract date of ``items``, also of dates without mismatches, and read them back."""
    days = sorted(r.pt for r in items.select("pt").distinct().collect())
    found = amount_mismatches(items).repartitionByRange("pt", "id").sortWithinPartitions("pt", "id", "modify_time")
    tables.write_partitions(found, path, "pt", days)
    return tables.read_table(items.sparkSession, path, found.schema, "pt", days)


def run_line_amount_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """List mismatching order-line versions and store them per extract date in a validation table."""
    path = f"{warehouse_for(spark, source_dir)}/validation/po_order_item_amount_mismatch"
    return store_amount_mismatches(read_table(spark, source_dir, "po_order_item"), path).drop("pt")


def run_order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_transitions(read_table(spark, source_dir, "po_order"))


def run_orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_lines(read_table(spark, source_dir, "po_order_item"), read_table(spark, source_dir, "po_order"))


def run_join_cardinality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    keys = {t: ["id", "modify_time"] for t in EXTRACT_TABLES}
    for left, left_key, right, right_key, _ in DECLARED_RELATIONS:
        keys[left].append(left_key)
        keys[right].append(right_key)
    # only ids and keys travel
    reduced = {n: latest_per_key(df.select(*dict.fromkeys(keys[n])), ["id"], ["modify_time"]) for n, df in _all(spark, source_dir).items()}
    return relation_audit(reduced)


def run_skew_safe_tenant_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    return tenant_line_aggregate(read_table(spark, source_dir, "po_order_item"))


def run_skew_safe_line_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve modifiers with the salted shuffle path, the one that scales past broadcast size."""
    ensure_checkpoint_dir(spark)
    return modifier_names(
        read_table(spark, source_dir, "po_order_item"), read_table(spark, source_dir, "sys_user"), broadcast_limit=0
    )
